-- uses: merge_stays, clean_outcomes
FROM (
    SELECT s.animal_id, unnest(['animal_type', 'primary_breed', 'sex']) AS field_name,
        unnest([s.animal_type, s.primary_breed, s.sex]) AS intake_value,
        unnest([o.animal_type, o.primary_breed, o.sex_outcome]) AS outcome_value
    FROM merge_stays AS s JOIN clean_outcomes AS o ON o.source_seq = s.outcome_seq
)
WHERE nullif(lower(intake_value), 'unknown') != nullif(lower(outcome_value), 'unknown')
