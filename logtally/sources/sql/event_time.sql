-- The column time_text, already stripped of white space, as a UTC time; null if it is not valid.
CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
        time_text,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
    THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
        CASE time_text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
        * coalesce(60 * try_cast(time_text[-5:-4] AS INT) + try_cast(time_text[-2:] AS INT), 0))
END
