-- uses: pet_stays
SELECT outcome_year AS year, animal_type, count(*) AS total_outcomes,
    count(*) FILTER (is_live_outcome = 1) AS live_outcomes,
    round(1000 * live_outcomes / total_outcomes) / 10 AS live_outcome_rate_pct
FROM pet_stays WHERE outcome_year BETWEEN 2015 AND 2025 GROUP BY 1, 2
