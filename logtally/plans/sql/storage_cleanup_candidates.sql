WITH files AS (
    SELECT *, string_split(folder, '/')[:-2] AS parent,
        regexp_full_match(string_split(folder, '/')[-1], 'batch_\d{8}_\d{6}') AS in_run
    FROM stored_files WHERE NOT regexp_matches(folder, 'checkpoint(/|$)')),
judged AS (
    SELECT *, CASE
        WHEN NOT is_committed THEN 'uncommitted'
        WHEN contains(folder, '_tmp_') THEN 'temporary'
        WHEN in_run AND EXISTS (
            SELECT 1 FROM files AS newer
            WHERE newer.in_run AND newer.file_name = '_SUCCESS'
                AND newer.parent = files.parent AND newer.folder > files.folder) THEN 'superseded'
        END AS reason
    FROM files)
SELECT file_id, folder, byte_size, reason
FROM judged WHERE reason IS NOT NULL AND epoch_us(modified_at) < epoch_us(TIMESTAMP '2025-04-06')
