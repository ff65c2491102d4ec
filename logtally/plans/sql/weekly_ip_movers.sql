WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, ip, count(*) AS n
    FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
earlier AS (SELECT week_start + 7 AS week_start, ip, n FROM weeks),
changes AS (
    SELECT week_start, ip, coalesce(earlier.n, 0) AS previous_count,
        coalesce(weeks.n, 0) AS connection_count, connection_count - previous_count AS count_change
    FROM weeks FULL JOIN earlier USING (week_start, ip))
SELECT week_start, if(count_change > 0, 'up', 'down') AS direction,
    (row_number() OVER (
        PARTITION BY week_start, count_change > 0 ORDER BY abs(count_change) DESC, ip))::INT
        AS ip_position,
    ip, previous_count, connection_count, count_change
FROM changes
WHERE count_change <> 0
    AND week_start IN (SELECT week_start FROM weeks INTERSECT SELECT week_start FROM earlier)
QUALIFY ip_position <= 20
