WITH used AS (
    SELECT ip, browser, event_time,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY ip ORDER BY event_time))
            AS gap,
        count(*) OVER (PARTITION BY ip, date_trunc('minute', event_time)) AS minute_count,
        count(browser) OVER (PARTITION BY ip, browser) AS agent_uses
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL)
SELECT ip, count(*) AS connection_count, min(event_time) AS first_seen,
    max(event_time) AS last_seen, count(DISTINCT event_time::DATE) AS active_days,
    max(minute_count) AS peak_minute_count, count(DISTINCT browser) AS agent_count,
    first(browser ORDER BY agent_uses DESC, browser) AS main_agent,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] / 1000000 AS median_gap_seconds
FROM used GROUP BY ip
