-- uses: fact_animal
WITH stays AS (
    SELECT has_name, outcome_category, list(length_of_stay_days) AS days
    FROM fact_animal WHERE length_of_stay_days <= 365 GROUP BY ALL
)
SELECT has_name, outcome_category, len(days) AS count, round(10 * list_sum(days) / len(days)) / 10 AS avg_los_days
FROM stays
