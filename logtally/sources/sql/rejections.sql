SELECT feed, msg_partition, msg_offset, payload, CASE
        WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN event_time > broker_time + INTERVAL 1 MINUTE THEN 'future_time'
        WHEN ip IS NULL OR regexp_full_match(ip, '[ \t\r\n"]*') THEN 'no_ip'
        WHEN browser IS NULL OR regexp_full_match(browser, '[ \t\r\n"]*') THEN 'no_agent'
    END AS reason
FROM (SELECT * FROM csv_records UNION ALL BY NAME SELECT * FROM json_records)
WHERE reason IS NOT NULL
