WITH active AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS n
    FROM archive_records WHERE event_time IS NOT NULL GROUP BY 1),
every_minute AS (
    SELECT event_date, event_date + to_minutes(unnest(range(1440))) AS minute_start
    FROM (SELECT DISTINCT minute_start::DATE AS event_date FROM active)),
days AS (
    SELECT event_date, count(n) AS active_minutes, list_sort(list(coalesce(n, 0))) AS counts,
        first(minute_start ORDER BY n DESC NULLS LAST, minute_start) AS peak_minute
    FROM every_minute LEFT JOIN active USING (minute_start) GROUP BY 1)
SELECT event_date, active_minutes, counts[720] AS median_count, counts[1368] AS p95_count,
    counts[1426] AS p99_count, counts[1440] AS peak_count, peak_minute
FROM days
