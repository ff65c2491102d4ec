SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, ip,
    count(*) FILTER (feed = 'csv') AS csv_count, count(*) FILTER (feed = 'json') AS json_count,
    if(count(DISTINCT feed) = 2, 'both', min(feed) || '_only') AS presence
FROM (SELECT * FROM csv_records UNION ALL BY NAME SELECT * FROM json_records)
WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2
