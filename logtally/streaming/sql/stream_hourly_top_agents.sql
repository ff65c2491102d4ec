SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY connection_count DESC, browser))::INT
        AS agent_position,
    browser, connection_count
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, browser, count(*) AS connection_count
    FROM json_records WHERE event_time IS NOT NULL AND browser IS NOT NULL GROUP BY 1, 2)
QUALIFY agent_position <= 5
