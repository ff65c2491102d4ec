SELECT * EXCLUDE (time_text), $event_time AS event_time
FROM (SELECT *, trim("timestamp", E' \t\r\n') AS time_text FROM csv_fields WHERE feed = 'csv')
