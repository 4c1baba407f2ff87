-- uses: clean_records
SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY event_time, feed, source_seq) AS event_no
FROM clean_records WHERE animal_id NOTNULL
