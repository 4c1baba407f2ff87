-- uses: merge_stays
SELECT animal_id, intake_seq, outcome_seq, animal_type, intake_type, intake_datetime, outcome_datetime,
    outcome_category, is_live_outcome, length_of_stay_days
FROM merge_stays
