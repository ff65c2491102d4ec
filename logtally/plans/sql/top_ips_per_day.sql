WITH counts AS (
    SELECT event_time::DATE AS event_date, ip, count(*) AS connection_count
    FROM archive_records WHERE event_time IS NOT NULL GROUP BY 1, 2),
shares AS (
    SELECT *, connection_count / sum(connection_count) OVER (PARTITION BY event_date) AS day_share
    FROM counts)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY connection_count DESC, ip))::INT
        AS ip_position,
    ip, connection_count, day_share
FROM shares WHERE ip IS NOT NULL
QUALIFY ip_position <= 10
