SELECT ip, count(*) AS connection_count
FROM raw_archive GROUP BY ip ORDER BY connection_count DESC, ip NULLS FIRST
