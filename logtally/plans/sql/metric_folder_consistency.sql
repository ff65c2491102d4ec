WITH minutes AS (
    SELECT date_trunc('minute', record_time) AS minute_start,
        sum(connection_count) FILTER (metric = 'ip') AS by_ip,
        sum(connection_count) FILTER (metric = 'agent') AS by_agent,
        sum(connection_count) FILTER (metric = 'day') AS by_day
    FROM metric_records GROUP BY 1)
SELECT minute_start::DATE AS event_date, sum(by_ip)::BIGINT AS ip_total,
    sum(by_agent)::BIGINT AS agent_total, sum(by_day)::BIGINT AS day_total,
    count(*) FILTER (coalesce(by_ip, 0) <> coalesce(by_agent, 0)) AS mismatched_minutes,
    coalesce(agent_total IS NOT NULL AND mismatched_minutes = 0 AND day_total >= ip_total, false)
        AS is_consistent
FROM minutes GROUP BY 1
