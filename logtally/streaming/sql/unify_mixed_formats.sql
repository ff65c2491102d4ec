SELECT feed, msg_partition, msg_offset, record_format, event_time, ip, browser
FROM mixed_records
WHERE event_time IS NOT NULL
