WITH RECURSIVE addresses AS (
    SELECT ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS address
    FROM (
        SELECT try_cast(string_split(ip, '.') AS BIGINT[]) AS octets FROM raw_archive
        WHERE regexp_full_match(ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}'))
    WHERE list_max(octets) <= 255),
levels (prefix_length, prefix, unclaimed, connection_count, total) AS (
    SELECT 32, address, count(*), count(*), (SELECT count(*) FROM addresses)
    FROM addresses GROUP BY address
    UNION ALL
    SELECT prefix_length - 1, prefix // 2, sum(if(100 * unclaimed >= total, 0, unclaimed))::BIGINT,
        sum(connection_count)::BIGINT, total
    FROM levels WHERE prefix_length > 0 GROUP BY prefix_length, prefix // 2, total)
SELECT printf('%d.%d.%d.%d/%d', first >> 24, first >> 16 & 255, first >> 8 & 255, first & 255,
        prefix_length) AS network,
    prefix_length, unclaimed AS claimed_count, connection_count
FROM (SELECT *, prefix << (32 - prefix_length) AS first FROM levels WHERE 100 * unclaimed >= total)
