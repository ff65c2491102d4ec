WITH payloads AS (
    SELECT feed, count(*) AS copies, min(epoch_us(broker_time)) AS first_us,
        max(epoch_us(broker_time)) AS last_us
    FROM (SELECT 'csv' AS feed, * FROM csv_messages
        UNION ALL BY NAME SELECT 'json' AS feed, * FROM json_messages)
    WHERE octet_length(payload) > 0 GROUP BY feed, payload)
SELECT feed, make_timestamp(first_us)::DATE AS arrival_date, count(*) AS payload_count,
    count(*) FILTER (copies > 1) AS resent_payloads, sum(copies - 1)::BIGINT AS extra_copies,
    max((last_us - first_us) / 1e6) FILTER (copies > 1) AS longest_span_seconds
FROM payloads GROUP BY 1, 2
