WITH used AS (
    SELECT ip, event_time, unnest(range(5)) AS minutes_back
    FROM csv_records WHERE ip IS NOT NULL AND event_time IS NOT NULL)
SELECT date_trunc('minute', event_time) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, ip, count(*) AS connection_count
FROM used
WHERE window_end + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM used)
GROUP BY 1, 3 HAVING count(*) >= 40
