WITH visits AS (
    SELECT DISTINCT ip, event_time::DATE AS visit_date
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL),
days AS (
    SELECT today.visit_date AS event_date, count(*) AS active_ips,
        count(*) FILTER (today.visit_date = first_date) AS new_ips,
        count(yesterday.ip) AS retained_ips
    FROM visits AS today
    JOIN (SELECT ip, min(visit_date) AS first_date FROM visits GROUP BY ip) USING (ip)
    LEFT JOIN visits AS yesterday
        ON yesterday.ip = today.ip AND yesterday.visit_date = today.visit_date - 1
    GROUP BY 1)
SELECT *, (SELECT count(DISTINCT ip) FROM visits WHERE event_date - visit_date BETWEEN 0 AND 6)
    AS active_ips_7d
FROM days
