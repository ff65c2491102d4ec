WITH arrivals AS (
    SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1000000 AS delay
    FROM (SELECT * FROM csv_records UNION ALL BY NAME SELECT * FROM json_records))
SELECT feed, date_trunc('hour', broker_time) AS hour_start, count(*) AS message_count,
    count(*) - count(event_time) AS no_time_count, count(*) - count(ip) AS no_ip_count,
    count(*) - count(browser) AS no_agent_count,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM arrivals GROUP BY 1, 2
