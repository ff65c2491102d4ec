SELECT metric, grain, time_bucket(to_minutes(span), record_time) AS window_start, dimension,
    sum(connection_count)::BIGINT AS connection_count,
    count(DISTINCT date_trunc('minute', record_time)) AS active_minutes
FROM (
    SELECT *, unnest(['5m', '1h', '1d']) AS grain, unnest([5, 60, 1440]) AS span
    FROM metric_records WHERE metric <> 'day')
GROUP BY 1, 2, 3, 4
