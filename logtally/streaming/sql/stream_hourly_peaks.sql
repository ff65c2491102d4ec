WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start, ip, count(*) AS n
    FROM csv_records GROUP BY 1, 2)
SELECT date_trunc('hour', minute_start) AS hour_start, ip, sum(n)::BIGINT AS connection_count,
    count(*) AS active_minutes, max(n) AS peak_minute_count,
    first(minute_start ORDER BY n DESC, minute_start) AS peak_minute
FROM minutes
WHERE hour_start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM csv_records)
GROUP BY 1, 2
