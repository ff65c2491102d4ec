WITH visits AS (
    SELECT DISTINCT ip, date_trunc('week', event_time)::DATE AS week_start
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL),
members AS (SELECT ip, min(week_start) AS cohort_week FROM visits GROUP BY 1),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, count(*) AS ip_count,
    count(*) / cohort_size AS retained_share
FROM visits JOIN members USING (ip) JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, cohort_size
