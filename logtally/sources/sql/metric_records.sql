-- The committed records that have a time and a count.
SELECT metric, dimension, connection_count, $event_time AS record_time
FROM (
    SELECT replace(folder, 'data/metrics/connections_by_', '') AS metric, connection_count,
        CASE metric WHEN 'ip' THEN record ->> 'ip' WHEN 'agent' THEN record ->> 'browser'
        END AS dimension,
        trim(CASE metric WHEN 'day' THEN record ->> 'date' ELSE record ->> 'window_start' END,
            E' \t\r\n') AS time_text
    FROM committed_lines)
WHERE record_time IS NOT NULL AND connection_count IS NOT NULL
