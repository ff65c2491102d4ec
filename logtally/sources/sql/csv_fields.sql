-- Every message of both feeds, read as CSV.
SELECT feed, msg_partition, msg_offset, broker_time, payload,
    text[1:cuts[1] - 1] AS "timestamp",
    CASE WHEN len(cuts) >= 2 THEN text[cuts[1] + 1:cuts[2] - 1] END AS ip,
    CASE WHEN len(cuts) >= 3 THEN text[cuts[2] + 1:cuts[3] - 1] END AS browser,
    coalesce(len(cuts) >= 3, false) AS is_well_formed
FROM (
    SELECT *, list_append(
        list_filter(
            list_transform(
                string_split(text, ''), lambda letter, place: CASE letter WHEN ',' THEN place END),
            lambda place: place IS NOT NULL AND len(string_split(text[place:], '"')) % 2 = 1),
        length(text) + 1) AS cuts
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
            decode(payload) AS text
        FROM (SELECT 'csv' AS feed, * FROM csv_messages
            UNION ALL BY NAME SELECT 'json' AS feed, * FROM json_messages)))
