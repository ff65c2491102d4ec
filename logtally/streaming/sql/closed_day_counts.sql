SELECT date_trunc('day', event_time)::TIMESTAMP AS "date", count(*) AS connection_count
FROM csv_records
WHERE "date" + INTERVAL 2 DAY <= (SELECT max(event_time) FROM csv_records)
GROUP BY 1
