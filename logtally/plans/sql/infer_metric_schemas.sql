WITH members AS (
    SELECT folder, file_id, field_name, '/' || field_name AS pointer, CASE
        WHEN json_type(record, pointer) IN ('BIGINT', 'UBIGINT')
            AND try_cast(json_extract_string(record, pointer) AS BIGINT) IS NOT NULL THEN 'long'
        WHEN json_type(record, pointer) IN ('UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'double'
        WHEN json_type(record, pointer) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type(record, pointer) = 'OBJECT' THEN 'struct'
        WHEN json_type(record, pointer) = 'ARRAY' THEN 'array'
        WHEN json_type(record, pointer) = 'VARCHAR' THEN 'string'
        END AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM committed_lines))
SELECT folder, field_name, CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        ELSE 'string' END AS field_type,
    count(kind) AS filled_count, records - count(kind) AS missing_count,
    count(DISTINCT file_id) FILTER (kind IS NOT NULL) AS file_count
FROM members
JOIN (SELECT folder, count(record) AS records FROM committed_lines GROUP BY folder) USING (folder)
GROUP BY folder, field_name, records
