WITH dated AS (
    SELECT event_time::DATE AS utc_date,
        timezone('Europe/Paris', timezone('UTC', event_time))::DATE AS local_date
    FROM archive_records WHERE event_time IS NOT NULL)
SELECT calendar_date,
    (SELECT count(*) FROM dated WHERE local_date = calendar_date) AS local_count,
    (SELECT count(*) FROM dated WHERE utc_date = calendar_date) AS utc_count,
    (SELECT count(*) FROM dated WHERE local_date = calendar_date AND utc_date <> local_date)
        AS shifted_count
FROM (SELECT utc_date AS calendar_date FROM dated UNION SELECT local_date FROM dated)
