SELECT event_time::DATE AS "date", count(*) AS connection_count
FROM archive_records GROUP BY 1 ORDER BY 1 NULLS FIRST
