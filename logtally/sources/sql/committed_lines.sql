-- record is the line if it is one JSON object, and null if it is broken.
SELECT file_id, folder, line_text,
    CASE WHEN json_valid(line_text) AND ltrim(line_text, E' \t\r\n') LIKE '{%'
        THEN line_text END AS record,
    CASE WHEN json_type(record, '$.connection_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(record, '$.connection_count') AS BIGINT)
    END AS connection_count
FROM metric_lines JOIN stored_files USING (file_id)
WHERE is_committed AND trim(line_text, E' \t\r\n') <> '' AND folder IN (
    'data/metrics/connections_by_ip',
    'data/metrics/connections_by_agent',
    'data/metrics/connections_by_day')
