SELECT file_id, log_time AS "timestamp", ip, browser, $event_time AS event_time
FROM (SELECT *, trim(log_time, E' \t\r\n') AS time_text FROM raw_archive)
