SELECT feed, msg_partition, msg_offset, reason, coalesce(octet_length(payload), 0) AS payload_bytes
FROM rejections
