-- Both feeds' records that have a time, with every derived value.
-- uses: present_values, missing_markers, parse_event_times, parse_ages, split_sex_status, primary_breeds
-- uses: outcome_categories, normalize_labels
WITH titles AS (
    SELECT DISTINCT raw_value, clean_value, if(list_contains(markers, clean_value), NULL, clean_value) AS tidy
    FROM normalize_labels, missing_markers
)
SELECT
    r.* REPLACE (
        (SELECT tidy FROM titles WHERE raw_value = r.intake_type) AS intake_type,
        (SELECT tidy FROM titles WHERE raw_value = r.intake_condition) AS intake_condition,
        (SELECT tidy FROM titles WHERE raw_value = r.animal_type) AS animal_type,
        (SELECT tidy FROM titles WHERE raw_value = r.outcome_type) AS outcome_type,
        (SELECT tidy FROM titles WHERE raw_value = r.outcome_subtype) AS outcome_subtype),
    coalesce((SELECT clean_value FROM titles WHERE raw_value = r.name), '') AS tidy_name,
    event_time,
    event_time::DATE AS event_date,
    year(event_time)::INT AS event_year,
    month(event_time)::INT AS event_month,
    dayname(event_time) AS event_dow,
    CASE WHEN event_month IN (3, 4, 5) THEN 'Spring' WHEN event_month IN (6, 7, 8) THEN 'Summer'
        WHEN event_month IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
    neuter_status, sex, age_days, age_years, age_group, primary_breed, is_mix, outcome_category, is_live_outcome
FROM present_values AS r
JOIN parse_event_times USING (feed, source_seq)
JOIN split_sex_status ON sex_text IS NOT DISTINCT FROM if(r.feed = 'intakes', sex_upon_intake, sex_upon_outcome)
JOIN primary_breeds AS b ON b.breed IS NOT DISTINCT FROM r.breed
LEFT JOIN parse_ages ON age_text IS NOT DISTINCT FROM age_upon_intake
LEFT JOIN outcome_categories AS c ON c.outcome_type IS NOT DISTINCT FROM r.outcome_type
WHERE event_time IS NOT NULL
