-- uses: fact_animal
SELECT outcome_year, animal_type, outcome_category, count(*) AS arrived_intact,
    count(*) FILTER (lower(neuter_status_outcome) IN ('neutered', 'spayed')) AS left_altered,
    round(1000 * left_altered / arrived_intact) / 10 AS altered_pct
FROM fact_animal WHERE lower(neuter_status_intake) = 'intact' GROUP BY 1, 2, 3
