SELECT folder, string_split(file_name, '.')[-1] AS file_format, count(*) AS file_count,
    sum(byte_size)::BIGINT AS total_bytes,
    count(*) FILTER (4 * byte_size < 134217728) AS small_files,
    greatest(1, (total_bytes + 134217727) // 134217728) AS target_files,
    file_count > target_files AS needs_compaction
FROM stored_files
WHERE (file_name LIKE '%.csv' OR file_name LIKE '%.json' OR file_name LIKE '%.parquet')
    AND file_name[1] NOT IN ('_', '.')
    AND is_committed IS DISTINCT FROM false
    AND NOT starts_with(folder, 'data/delta/')
    AND NOT regexp_matches(folder, 'checkpoint(/|$)|_tmp_')
GROUP BY 1, 2
