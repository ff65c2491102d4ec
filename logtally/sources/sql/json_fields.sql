-- Every message of both feeds, read as JSON.
SELECT feed, msg_partition, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
    payload,
    json_extract_string(record, '$.timestamp') AS "timestamp",
    json_extract_string(record, '$.device_info.ip_address') AS ip,
    json_extract_string(record, '$.device_info.browser') AS browser,
    record IS NOT NULL AS is_well_formed
FROM (
    SELECT *, CASE WHEN json_valid(decode(payload)) AND ltrim(decode(payload), E' \t\r\n') LIKE '{%'
        THEN decode(payload) END AS record
    FROM (SELECT 'csv' AS feed, * FROM csv_messages
        UNION ALL BY NAME SELECT 'json' AS feed, * FROM json_messages))
