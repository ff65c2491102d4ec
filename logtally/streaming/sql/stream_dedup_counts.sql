SELECT date_trunc('minute', event_time) AS window_start, ip, count(*) AS connection_count
FROM (SELECT DISTINCT event_time, ip, browser FROM csv_records)
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM csv_records)
GROUP BY 1, 2
