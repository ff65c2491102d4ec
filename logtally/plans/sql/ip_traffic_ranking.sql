SELECT ip, connection_count, row_number() OVER busiest_first AS ip_position,
    (sum(connection_count) OVER busiest_first)::BIGINT AS cumulative_count,
    sum(connection_count) OVER busiest_first / sum(connection_count) OVER () AS cumulative_share
FROM (SELECT ip, count(*) AS connection_count FROM raw_archive GROUP BY ip)
WINDOW busiest_first AS (ORDER BY connection_count DESC, ip NULLS FIRST)
