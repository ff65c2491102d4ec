SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT ip) AS ip_count,
    count(DISTINCT browser) AS agent_count, min(event_time) AS first_time,
    max(event_time) AS last_time
FROM archive_records GROUP BY 1
