-- uses: merge_stays, parse_event_times over birth_records
SELECT animal_id, age_upon_intake, age_group, event_time::DATE AS birth_date,
    [NULL, '< 3 months', '3-12 months', '1-3 years', '3-7 years', '7+ years'][
        1 + len([days FOR days IN [0, 90, 365, 1095, 2555] IF intake_date - event_time::DATE >= days])
    ] AS age_group_by_birth,
    CASE WHEN birth_date > intake_date THEN 'born_after_intake' WHEN age_days_intake IS NULL THEN 'age_unreadable'
        ELSE 'other_age_group' END AS problem
FROM merge_stays JOIN parse_event_times_over_birth_records ON source_seq = outcome_seq
WHERE event_time NOTNULL AND age_group IS DISTINCT FROM age_group_by_birth
