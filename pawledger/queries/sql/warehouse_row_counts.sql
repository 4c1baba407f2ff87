-- uses: clean_intakes, clean_outcomes, merge_stays, fact_animal, agg_monthly_intake, agg_outcome_summary
SELECT 'intakes_raw' AS table_name, count(*) AS row_count FROM intakes_raw
UNION ALL SELECT 'outcomes_raw', count(*) FROM outcomes_raw
UNION ALL SELECT 'intakes_clean', count(*) FROM clean_intakes
UNION ALL SELECT 'outcomes_clean', count(*) FROM clean_outcomes
UNION ALL SELECT 'animals_merged', count(*) FROM merge_stays
UNION ALL SELECT 'fact_animal', count(*) FROM fact_animal
UNION ALL SELECT 'agg_monthly_intake', count(*) FROM agg_monthly_intake
UNION ALL SELECT 'agg_outcome_summary', count(*) FROM agg_outcome_summary
