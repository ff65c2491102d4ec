WITH used AS (
    SELECT ip, event_time,
        event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 30 MINUTE
            AS after_silence
    FROM csv_records WHERE ip IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY ip ORDER BY event_time) AS visit
    FROM used)
SELECT ip, min(event_time) AS session_start, max(event_time) AS last_seen,
    count(*) AS connection_count
FROM numbered GROUP BY ip, visit
HAVING last_seen + INTERVAL 31 MINUTE
    <= (SELECT date_trunc('millisecond', max(event_time)) FROM used)
