-- uses: present_values
SELECT
    outcome_type,
    CASE
        WHEN outcome_type ILIKE '%adopt%' THEN 'Adoption'
        WHEN outcome_type ILIKE '%transfer%' THEN 'Transfer'
        WHEN outcome_type ILIKE '%return%' THEN 'Return to Owner'
        WHEN outcome_type ILIKE '%euthan%' THEN 'Euthanasia'
        WHEN outcome_type ILIKE '%died%' THEN 'Died'
        WHEN outcome_type ILIKE '%rto%' THEN 'Return to Owner'
        ELSE 'Other'
    END AS outcome_category,
    outcome_category IN ('Adoption', 'Transfer', 'Return to Owner') AS is_live_outcome,
    count(*) AS record_count
FROM present_values WHERE feed = 'outcomes' GROUP BY outcome_type
