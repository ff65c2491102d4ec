WITH history AS (
    SELECT make_timestamp(epoch_us(time_window.start_time)) AS window_start, ip,
        sum(connection_count)::BIGINT AS n
    FROM hourly_history GROUP BY 1, 2),
streamed AS (
    SELECT date_trunc('hour', event_time) AS window_start, ip, count(*) AS n
    FROM json_records WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(history.window_start, streamed.window_start) AS window_start,
    coalesce(history.ip, streamed.ip) AS ip,
    coalesce(history.n, 0) + coalesce(streamed.n, 0) AS connection_count,
    CASE WHEN history.n IS NULL THEN 'inserted' WHEN streamed.n IS NULL THEN 'kept' ELSE 'updated'
    END AS row_status
FROM history FULL JOIN streamed
    ON history.window_start = streamed.window_start AND history.ip IS NOT DISTINCT FROM streamed.ip
