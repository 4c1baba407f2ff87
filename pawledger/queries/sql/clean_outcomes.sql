-- uses: clean_records
SELECT source_seq, animal_id, name, event_time AS outcome_datetime, monthyear AS outcome_monthyear, date_of_birth,
    outcome_type, outcome_subtype, animal_type, sex_upon_outcome, age_upon_outcome, breed, color,
    event_date AS outcome_date, event_year AS outcome_year, event_month AS outcome_month, event_dow AS outcome_dow,
    season AS outcome_season, neuter_status AS neuter_status_outcome, sex AS sex_outcome, outcome_category,
    is_live_outcome, primary_breed
FROM clean_records WHERE feed = 'outcomes'
