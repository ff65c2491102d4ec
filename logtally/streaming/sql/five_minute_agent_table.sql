SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, browser, count(*) AS connection_count
FROM json_records WHERE event_time IS NOT NULL GROUP BY 1, 3
