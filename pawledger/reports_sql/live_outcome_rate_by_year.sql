-- The share of dogs and cats that left alive, per year of outcome.
WITH years AS (
    SELECT outcome_year AS year, animal_type, count(*) AS total_outcomes, count_if(is_live_outcome = 1) AS live_outcomes
    FROM fact_animal
    GROUP BY ALL
)
SELECT *, round(100D * live_outcomes / total_outcomes, 1) AS live_outcome_rate_pct
FROM years
WHERE year BETWEEN 2015 AND 2025 AND animal_type IN ('Dog', 'Cat')
ORDER BY ALL
