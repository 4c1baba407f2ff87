-- uses: feed_records, missing_markers, parse_event_times
WITH entries AS (SELECT feed, source_seq, animal_id, [*COLUMNS(* EXCLUDE (source_seq))] AS content FROM feed_records)
SELECT feed, animal_id, event_time, count(*) AS record_count, count(DISTINCT content) AS variant_count,
    max(source_seq) AS kept_seq
FROM entries JOIN parse_event_times USING (feed, source_seq), missing_markers
WHERE event_time NOTNULL AND NOT list_contains(markers, animal_id)
GROUP BY ALL HAVING count(*) > 1
