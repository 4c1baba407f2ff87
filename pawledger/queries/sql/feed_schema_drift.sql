-- uses: accepted_records
WITH expected AS (
    SELECT 'intakes' AS feed, column_name FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM intakes_raw)
    UNION ALL SELECT 'outcomes', column_name FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM outcomes_raw)
), keys AS (
    SELECT portal_id, feed, field.key AS key_name, next_offset AS feed_records, count(*) AS present_count,
        count(*) FILTER (field.type = 'NULL') AS null_count, min(record_offset) AS first_offset
    FROM accepted_records, json_each(record) AS field WHERE state = 'complete' GROUP BY ALL
)
SELECT *, EXISTS (FROM expected WHERE expected.feed = keys.feed AND column_name = key_name) AS is_expected FROM keys
