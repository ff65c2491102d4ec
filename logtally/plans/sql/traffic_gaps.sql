WITH active AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS n
    FROM archive_records WHERE event_time IS NOT NULL GROUP BY 1),
gaps AS (
    SELECT lag(minute_start) OVER in_order + INTERVAL 1 MINUTE AS gap_start,
        minute_start AS gap_end, lag(n) OVER in_order AS count_before, n AS count_after
    FROM active WINDOW in_order AS (ORDER BY minute_start))
SELECT gap_start, gap_end, date_sub('minute', gap_start, gap_end) AS gap_minutes,
    count_before, count_after
FROM gaps WHERE gap_minutes >= 15
