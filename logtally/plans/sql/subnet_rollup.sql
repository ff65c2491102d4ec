WITH addresses AS (
    SELECT ip, string_split(ip, '.') AS octets, coalesce(
        regexp_full_match(ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
            AND list_max(try_cast(octets AS INT[])) <= 255, false) AS is_ipv4
    FROM raw_archive),
networks AS (
    SELECT ip, kept * 8 AS prefix_length,
        array_to_string(list_resize(octets[1:kept], 4, '0'), '.') || '/' || kept * 8 AS network
    FROM (SELECT *, unnest([3, 2, 1, 0]) AS kept FROM addresses WHERE is_ipv4)
    UNION ALL
    SELECT ip, NULL, 'other' FROM addresses WHERE NOT is_ipv4)
SELECT network, prefix_length, count(*) AS connection_count, count(DISTINCT ip) AS ip_count
FROM networks GROUP BY 1, 2
