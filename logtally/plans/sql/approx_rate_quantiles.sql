WITH rates AS (
    SELECT date_trunc('minute', event_time) AS minute_start, ip, count(*) AS rate
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
days AS (
    SELECT minute_start::DATE AS event_date, list(rate ORDER BY rate) AS ascending
    FROM rates GROUP BY 1)
SELECT event_date, permille, len(ascending) AS rate_count,
    ascending[(len(ascending) * permille + 999) // 1000] AS rate_estimate
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM days)
