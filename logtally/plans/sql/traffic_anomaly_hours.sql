WITH hours AS (
    SELECT hour_start, count(event_time) AS connection_count,
        (hour(hour_start), isodow(hour_start) >= 6) AS peers
    FROM (SELECT TIMESTAMP '2025-03-10' + to_hours(unnest(range(672))) AS hour_start)
    LEFT JOIN archive_records ON date_trunc('hour', event_time) = hour_start
    GROUP BY hour_start),
usual AS (
    SELECT *, median(connection_count::DOUBLE) OVER (PARTITION BY peers) AS usual_count FROM hours),
spreads AS (
    SELECT *, greatest(
        1.4826 * median(abs(connection_count - usual_count)) OVER (PARTITION BY peers), 1) AS spread
    FROM usual)
SELECT hour_start, connection_count, usual_count, spread,
    (connection_count - usual_count) / spread AS score, abs(score) > 3.5 AS is_anomaly
FROM spreads
