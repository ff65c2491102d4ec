SELECT if(event_time < TIMESTAMP '2025-03-24', 'summary', 'raw') AS tier,
    event_time::DATE AS event_date, browser, count(*) AS connection_count
FROM archive_records GROUP BY 1, 2, 3
