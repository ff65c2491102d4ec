WITH marked AS (
    SELECT ip, browser, event_time, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY ip, browser ORDER BY event_time)
            + INTERVAL 30 MINUTE, true) AS opens
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip, browser ORDER BY event_time)
        AS session_no
    FROM marked)
SELECT ip, browser, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS connection_count
FROM numbered GROUP BY 1, 2, 3
