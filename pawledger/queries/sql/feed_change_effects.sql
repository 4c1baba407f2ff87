-- uses: raw_records
WITH versions AS (
    FROM raw_records
    UNION ALL BY NAME SELECT DISTINCT 'intakes' AS feed, * FROM intake_changes
    UNION ALL BY NAME SELECT DISTINCT 'outcomes' AS feed, * FROM outcome_changes
), packed AS (
    SELECT feed, change_id, source_seq, changed_at, is_deleted IS TRUE AS gone,
        if(feed = 'intakes',
            [animal_id, name, datetime, monthyear, found_location, intake_type, intake_condition, animal_type,
                sex_upon_intake, age_upon_intake, breed, color],
            [animal_id, name, datetime, monthyear, date_of_birth, outcome_type, outcome_subtype, animal_type,
                sex_upon_outcome, age_upon_outcome, breed, color]) AS content,
        if(feed = 'intakes',
            (SELECT list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM intakes_raw)),
            (SELECT list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM outcomes_raw))) AS names
    FROM versions
), steps AS (
    SELECT *, lag(gone) OVER history AS was_gone, lag(content) OVER history AS was,
        lead(change_id) OVER history IS NULL AS is_final
    FROM packed WINDOW history AS (PARTITION BY feed, source_seq ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT feed, change_id, source_seq, changed_at,
    CASE WHEN gone AND NOT was_gone THEN 'withdraw' WHEN NOT gone AND was_gone IS NULL THEN 'insert'
        WHEN NOT gone AND was_gone THEN 'republish' WHEN NOT gone AND content IS DISTINCT FROM was THEN 'correct'
        ELSE 'none' END AS effect,
    if(effect = 'correct', [names[n] FOR n IN range(1, 13) IF content[n] IS DISTINCT FROM was[n]], [])
        AS changed_columns,
    is_final
FROM steps WHERE change_id NOTNULL
