WITH timed AS (SELECT * FROM archive_records WHERE event_time IS NOT NULL)
SELECT 'ip' AS metric, date_trunc('minute', event_time) AS window_start, ip AS dimension,
    count(*) AS connection_count
FROM timed GROUP BY 2, 3
UNION ALL
SELECT 'agent', date_trunc('minute', event_time), browser, count(*) FROM timed GROUP BY 2, 3
UNION ALL
SELECT 'day', date_trunc('day', event_time), NULL, count(*) FROM timed GROUP BY 2
