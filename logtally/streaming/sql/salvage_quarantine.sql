WITH claimed AS (
    SELECT *, coalesce(event_time, make_timestamp(CASE
            WHEN regexp_full_match("timestamp", '\d{10}') THEN "timestamp"::BIGINT * 1000000
            WHEN regexp_full_match("timestamp", '\d{13}') THEN "timestamp"::BIGINT * 1000
        END)) AS claimed_time,
        claimed_time <= broker_time + INTERVAL 1 MINUTE AS is_usable
    FROM rejections JOIN mixed_records USING (feed, msg_partition, msg_offset)
    WHERE is_well_formed AND NOT regexp_full_match(ip, '[ \t\r\n"]*')
        AND regexp_matches(coalesce("timestamp", ''), '^[ \t\r\n"]*$|\d'))
SELECT feed, msg_partition, msg_offset, reason,
    if(is_usable, if(event_time IS NULL, 'epoch', 'logged'), 'broker') AS time_source,
    if(is_usable, claimed_time, broker_time) AS event_time, ip, browser
FROM claimed
