SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    CASE verdict WHEN true THEN 'bot' WHEN false THEN 'human' ELSE 'unknown' END AS traffic_class,
    count(*) AS connection_count
FROM json_records LEFT JOIN verdicts USING (ip)
WHERE event_time IS NOT NULL GROUP BY 1, 2
