-- uses: clean_records
SELECT source_seq, animal_id, tidy_name AS name, event_time AS intake_datetime, monthyear AS intake_monthyear,
    found_location, intake_type, intake_condition, animal_type, sex_upon_intake, age_upon_intake, breed, color,
    event_date AS intake_date, event_year AS intake_year, event_month AS intake_month, event_dow AS intake_dow,
    season AS intake_season, neuter_status AS neuter_status_intake, sex, age_days AS age_days_intake,
    age_years AS age_years_intake, age_group, primary_breed, is_mix, tidy_name != '' AS has_name
FROM clean_records WHERE feed = 'intakes'
