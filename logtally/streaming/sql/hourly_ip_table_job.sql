SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    ip, count(*) AS "count"
FROM json_records WHERE event_time IS NOT NULL GROUP BY 1, 3
