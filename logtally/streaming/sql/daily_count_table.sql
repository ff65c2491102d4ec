SELECT date_trunc('day', event_time)::TIMESTAMP AS window_start,
    window_start + INTERVAL 1 DAY AS window_end, count(*) AS connection_count
FROM json_records WHERE event_time IS NOT NULL GROUP BY 1
