SELECT event_time::DATE AS event_date, browser, count(*) FILTER (was_stored) AS previous_count,
    count(*) AS connection_count
FROM (SELECT event_time, browser, true AS was_stored FROM archive_records
    UNION ALL SELECT event_time, browser, false FROM csv_records)
WHERE event_time::DATE IN (SELECT event_time::DATE FROM csv_records)
GROUP BY 1, 2
