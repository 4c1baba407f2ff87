-- uses: changed_feeds
SELECT source_seq, changed_at,
    (SELECT count(DISTINCT change_id) FROM outcome_changes AS c WHERE c.source_seq = f.source_seq) AS change_count,
    animal_id, name, datetime, monthyear, date_of_birth, outcome_type, outcome_subtype, animal_type,
    sex_upon_outcome, age_upon_outcome, breed, color
FROM changed_feeds AS f WHERE feed = 'outcomes'
