WITH days AS (
    SELECT event_time::DATE AS event_date, count(*) AS n
    FROM archive_records WHERE event_time IS NOT NULL GROUP BY 1)
SELECT today.event_date, today.n AS connection_count,
    coalesce(yesterday.n, 0) AS previous_day_count,
    coalesce(last_week.n, 0) AS previous_week_count,
    today.n / last_week.n AS week_ratio,
    (SELECT sum(n) FROM days WHERE today.event_date - days.event_date BETWEEN 0 AND 6) / 7
        AS average_7d,
    (SELECT sum(n) FROM days WHERE days.event_date <= today.event_date)::BIGINT AS running_total
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.event_date = today.event_date - 1
LEFT JOIN days AS last_week ON last_week.event_date = today.event_date - 7
