SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
    min(broker_time) AS first_arrival, count(*) AS connection_count
FROM csv_records
WHERE event_time IS NOT NULL AND ip IS NOT NULL
    AND ip NOT IN (SELECT ip FROM raw_archive WHERE ip IS NOT NULL)
GROUP BY ip
