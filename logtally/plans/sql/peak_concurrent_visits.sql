WITH marked AS (
    SELECT ip, browser, event_time, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY ip, browser ORDER BY event_time)
            + INTERVAL 30 MINUTE, true) AS opens
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip, browser ORDER BY event_time)
        AS session_no
    FROM marked),
visits AS (
    SELECT date_trunc('minute', min(event_time)) AS first_minute,
        date_trunc('minute', max(event_time)) AS last_minute
    FROM numbered GROUP BY ip, browser, session_no),
minutes AS (
    SELECT minute_start, count(*) AS under_way,
        count(*) FILTER (minute_start IN (first_minute, date_trunc('day', minute_start))) AS begun
    FROM (
        SELECT *, unnest(generate_series(first_minute, last_minute, INTERVAL 1 MINUTE))
            AS minute_start
        FROM visits)
    GROUP BY 1)
SELECT minute_start::DATE AS event_date, sum(begun)::BIGINT AS visit_count,
    max(under_way) AS peak_visits,
    first(minute_start ORDER BY under_way DESC, minute_start) AS peak_minute
FROM minutes GROUP BY 1
