WITH keyed AS (
    SELECT 'ip' AS metric, INTERVAL 5 MINUTE AS span, ip AS dimension, event_time FROM json_records
    UNION ALL SELECT 'agent', INTERVAL 5 MINUTE, browser, event_time FROM json_records
    UNION ALL SELECT 'day', INTERVAL 1 DAY, NULL, event_time FROM json_records)
SELECT metric, time_bucket(span, event_time) AS window_start, window_start + span AS window_end,
    dimension, count(*) AS connection_count
FROM keyed WHERE event_time IS NOT NULL GROUP BY 1, 2, span, dimension
