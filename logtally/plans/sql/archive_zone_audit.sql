WITH logged AS (
    SELECT file_id, event_time AS stored_text, $event_time AS logged_time
    FROM (SELECT *, trim(log_time, E' \t\r\n') AS time_text FROM raw_archive)),
shifts AS (
    SELECT file_id, nullif(
        date_diff('second', date_trunc('second', logged_time), date_trunc('second', $event_time)),
        0) AS shift
    FROM (SELECT *, trim(stored_text, E' \t\r\n') AS time_text FROM logged))
SELECT file_id, count(*) AS row_count, count(shift) AS shifted_count,
    min(shift) AS least_shift_seconds, max(shift) AS greatest_shift_seconds
FROM shifts GROUP BY 1 HAVING shifted_count > 0
