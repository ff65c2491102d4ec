WITH timed AS (
    SELECT ip, browser, date_trunc('minute', event_time) AS minute_start,
        date_trunc('day', event_time)::TIMESTAMP AS day_start, max(event_time) OVER () AS newest
    FROM csv_records)
SELECT 'ip' AS metric, minute_start AS window_start, ip AS dimension, count(*) AS connection_count
FROM timed WHERE minute_start + INTERVAL 1 MINUTE <= newest - INTERVAL 1 MINUTE GROUP BY 2, 3
UNION ALL
SELECT 'agent', minute_start, browser, count(*)
FROM timed WHERE minute_start + INTERVAL 1 MINUTE <= newest - INTERVAL 1 MINUTE GROUP BY 2, 3
UNION ALL
SELECT 'day', day_start, NULL, count(*)
FROM timed WHERE day_start + INTERVAL 1 DAY <= newest - INTERVAL 1 DAY GROUP BY 2
UNION ALL
SELECT 'raw', NULL, NULL, count(*) FROM csv_messages
