WITH agents AS (
    SELECT event_time::DATE AS event_date,
        lower(nullif(regexp_extract(browser, '^[^(]*\(([A-Za-z]*)', 1), '')) AS platform,
        string_split(regexp_extract_all(browser, '[A-Za-z-]+/[0-9]+')[-1], '/') AS token
    FROM archive_records WHERE event_time IS NOT NULL)
SELECT event_date, platform, lower(token[1]) AS product, token[2] AS major_version,
    count(*) AS connection_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM agents GROUP BY 1, 2, 3, 4
