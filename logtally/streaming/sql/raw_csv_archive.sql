SELECT nullif("timestamp", '') AS "timestamp", nullif(ip, '') AS ip, nullif(browser, '') AS browser,
    event_time - to_microseconds(microsecond(event_time) % 1000) AS event_time
FROM csv_records
