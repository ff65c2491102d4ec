SELECT msg_partition, msg_offset, "timestamp", ip, browser, event_time
FROM csv_records
