-- uses: present_values, parse_event_times
SELECT
    animal_id,
    count(*) AS raw_records,
    count(event_time) FILTER (feed = 'intakes') AS intake_count,
    count(event_time) FILTER (feed = 'outcomes') AS outcome_count,
    max(event_time) FILTER (feed = 'intakes') AS last_intake,
    max(event_time) FILTER (feed = 'outcomes') AS last_outcome,
    CASE WHEN count(event_time) = 0 THEN 'no_valid_event' WHEN last_intake IS NULL THEN 'no_intake'
        WHEN last_outcome IS NULL THEN 'no_outcome' WHEN last_outcome >= last_intake THEN 'kept'
        ELSE 'outcome_before_intake' END AS status
FROM present_values JOIN parse_event_times USING (feed, source_seq) GROUP BY animal_id
