SELECT browser, count(*) AS connection_count
FROM raw_archive GROUP BY browser ORDER BY connection_count DESC, browser NULLS FIRST
