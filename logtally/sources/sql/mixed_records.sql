-- Every message with a payload, read in the format that it appears to have.
WITH fields AS (
    SELECT *, 'json' AS record_format
    FROM json_fields WHERE ltrim(decode(payload), E' \t\r\n') LIKE '{%'
    UNION ALL BY NAME
    SELECT * REPLACE (
            if(ip LIKE '"%"', replace(ip[2:-2], '""', '"'), ip) AS ip,
            if(browser LIKE '"%"', replace(browser[2:-2], '""', '"'), browser) AS browser),
        'csv' AS record_format
    FROM csv_fields WHERE ltrim(decode(payload), E' \t\r\n') NOT LIKE '{%')
SELECT * EXCLUDE (time_text), $event_time AS event_time
FROM (SELECT *, trim("timestamp", E' \t\r\n') AS time_text FROM fields)
