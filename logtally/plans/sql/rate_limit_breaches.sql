WITH loads AS (
    SELECT ip, event_time, count(*) OVER (
        PARTITION BY ip ORDER BY epoch_us(event_time)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL)
SELECT ip, event_time::DATE AS event_date, count(*) AS breach_count,
    min(event_time) AS first_breach, max(event_time) AS last_breach, max(recent) AS peak_load
FROM loads WHERE recent > 30 GROUP BY 1, 2
