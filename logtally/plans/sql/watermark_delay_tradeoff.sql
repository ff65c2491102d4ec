WITH used AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER (
            ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS horizon
    FROM csv_records WHERE event_time IS NOT NULL)
SELECT delay_seconds, (SELECT count(*) FROM used) AS message_count,
    count(window_end) AS late_count, count(DISTINCT window_end) AS affected_minutes,
    count(window_end) / (SELECT nullif(count(*), 0) FROM used) AS late_share
FROM (SELECT unnest([0, 60, 300, 3600, 86400]) AS delay_seconds)
LEFT JOIN used ON window_end <= horizon - to_seconds(delay_seconds)
GROUP BY delay_seconds
