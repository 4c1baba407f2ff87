-- Each outcome category's share of its species; null if the species has no identified animal.
WITH totalled AS (
    SELECT *, sum(outcome_count) OVER (PARTITION BY animal_type) AS of_species FROM agg_outcome_summary
)
SELECT animal_type, outcome_category, outcome_count,
    round(try_divide(100D * outcome_count, of_species), 1) AS pct_of_type
FROM totalled
ORDER BY animal_type, outcome_count DESC, outcome_category
