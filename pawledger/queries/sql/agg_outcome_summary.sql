-- uses: fact_animal
SELECT animal_type, outcome_category, count(animal_id) AS outcome_count,
    round_even(10 * sum(length_of_stay_days) / count(*), 0) / 10 AS avg_los_days
FROM fact_animal WHERE animal_type NOTNULL GROUP BY ALL
