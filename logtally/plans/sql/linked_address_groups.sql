WITH RECURSIVE rare AS (
    SELECT ip, browser
    FROM (SELECT DISTINCT ip, browser FROM raw_archive WHERE ip IS NOT NULL AND browser IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY browser) BETWEEN 2 AND 10),
links AS (
    SELECT DISTINCT one.ip, other.ip AS neighbour FROM rare AS one JOIN rare AS other USING (browser)),
reached (ip, origin) AS (
    -- A group's least address is among those that have no lesser neighbour.
    SELECT ip, ip FROM links GROUP BY ip HAVING ip = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (ip) WHERE neighbour > origin),
members AS (SELECT ip, min(origin) AS group_ip FROM reached GROUP BY ip),
sizes AS (
    SELECT group_ip, count(DISTINCT ip) AS group_size, count(DISTINCT browser) AS group_agents
    FROM members JOIN rare USING (ip) GROUP BY group_ip)
SELECT ip, group_ip, group_size, group_agents FROM members JOIN sizes USING (group_ip)
