-- uses: clean_intakes, clean_outcomes
WITH came AS (
    SELECT DISTINCT ON (animal_id) * FROM clean_intakes ORDER BY intake_datetime DESC, source_seq DESC
), went AS (
    SELECT DISTINCT ON (animal_id) * FROM clean_outcomes ORDER BY outcome_datetime DESC, source_seq DESC
)
SELECT came.* EXCLUDE (source_seq), outcome_datetime, outcome_date, outcome_year, outcome_month, outcome_season,
    outcome_dow, outcome_type, outcome_category, is_live_outcome, neuter_status_outcome, outcome_subtype,
    date_sub('day', intake_datetime, outcome_datetime)::INT AS length_of_stay_days,
    came.source_seq AS intake_seq, went.source_seq AS outcome_seq
FROM came JOIN went ON came.animal_id IS NOT DISTINCT FROM went.animal_id
WHERE outcome_datetime >= intake_datetime
