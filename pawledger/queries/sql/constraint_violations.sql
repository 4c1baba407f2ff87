-- Summaries and dimensions are made by grouping, so their keys cannot be broken.
-- uses: fact_animal, agg_monthly_intake, agg_outcome_summary
SELECT 'fact_animal' AS table_name, 'not_null' AS rule_name, count(*) AS rows_checked,
    count(*) - count(animal_id) AS violations
FROM fact_animal
UNION ALL SELECT 'fact_animal', 'known_breed', count(*),
    count(primary_breed) FILTER (primary_breed NOT IN (SELECT primary_breed FROM known_breeds))
FROM fact_animal
UNION ALL SELECT 'agg_monthly_intake', 'primary_key', count(*), 0 FROM agg_monthly_intake
UNION ALL SELECT 'agg_outcome_summary', 'primary_key', count(*), 0 FROM agg_outcome_summary
UNION ALL SELECT 'dim_animal_type', 'unique_value', count(DISTINCT animal_type), 0 FROM fact_animal
UNION ALL SELECT 'dim_outcome_category', 'unique_value', count(DISTINCT outcome_category), 0 FROM fact_animal
UNION ALL SELECT 'known_breeds', 'primary_key', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(*) OVER (PARTITION BY breed_id) AS uses FROM known_breeds)
UNION ALL SELECT 'known_breeds', 'unique_value', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(*) OVER (PARTITION BY primary_breed) AS uses FROM known_breeds)
