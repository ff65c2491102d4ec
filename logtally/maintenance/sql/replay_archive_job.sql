SELECT row_number() OVER (ORDER BY event_time NULLS LAST, "timestamp" NULLS LAST,
        logged.ip NULLS LAST, logged.browser NULLS LAST) - 1 AS msg_offset,
    "timestamp",
    if(ip LIKE '"%"', replace(ip[2:-2], '""', '"'), ip) AS ip,
    if(browser LIKE '"%"', replace(browser[2:-2], '""', '"'), browser) AS browser,
    event_time
FROM archive_records AS logged
