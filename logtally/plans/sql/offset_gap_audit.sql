SELECT feed, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
    make_timestamp(epoch_us(lag(broker_time) OVER in_order)) AS time_before,
    make_timestamp(epoch_us(broker_time)) AS time_after
FROM (SELECT 'csv' AS feed, * FROM csv_messages
    UNION ALL BY NAME SELECT 'json' AS feed, * FROM json_messages)
WINDOW in_order AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
