WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS connection_count
    FROM csv_records
    WHERE hour_start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM csv_records)
    GROUP BY 1),
compared AS (
    SELECT *, (
        SELECT count(*) / 4 FROM archive_records
        WHERE event_time >= TIMESTAMP '2025-03-10' AND event_time < TIMESTAMP '2025-04-07'
            AND isodow(event_time) = isodow(hour_start) AND hour(event_time) = hour(hour_start)
        ) AS baseline
    FROM hours)
SELECT * FROM compared WHERE connection_count >= 10 AND connection_count > 2 * baseline
