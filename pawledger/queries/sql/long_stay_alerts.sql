-- uses: clean_intakes, clean_outcomes, clean_records
SELECT i.source_seq AS intake_seq, i.animal_id, i.animal_type, intake_datetime,
    intake_datetime + INTERVAL 30 DAYS AS due_at
FROM clean_intakes AS i
ASOF LEFT JOIN clean_outcomes AS o ON o.animal_id = i.animal_id AND intake_datetime <= outcome_datetime
WHERE i.animal_id NOTNULL AND due_at < (SELECT max(event_time) FROM clean_records)
    AND (outcome_datetime IS NULL OR outcome_datetime > due_at)
