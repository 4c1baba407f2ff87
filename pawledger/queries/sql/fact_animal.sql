-- uses: merge_stays, missing_markers
WITH stored AS (
    SELECT * REPLACE (
        has_name::INT AS has_name,
        is_mix::INT AS is_mix,
        is_live_outcome::INT AS is_live_outcome,
        if(list_contains(markers, name), NULL, name) AS name,
        if(list_contains(markers, primary_breed), NULL, primary_breed) AS primary_breed,
        if(list_contains(markers, sex), NULL, sex) AS sex,
        if(list_contains(markers, neuter_status_intake), NULL, neuter_status_intake) AS neuter_status_intake,
        if(list_contains(markers, neuter_status_outcome), NULL, neuter_status_outcome) AS neuter_status_outcome)
    FROM merge_stays, missing_markers
)
SELECT animal_id, name, has_name, intake_date, intake_year, intake_month, intake_season, intake_dow, intake_type,
    intake_condition, found_location, animal_type, primary_breed, is_mix, color, sex, neuter_status_intake, age_group,
    age_years_intake, age_days_intake, outcome_date, outcome_year, outcome_month, outcome_season, outcome_dow,
    outcome_type, outcome_subtype, outcome_category, is_live_outcome, neuter_status_outcome, length_of_stay_days
FROM stored
