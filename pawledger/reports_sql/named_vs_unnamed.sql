-- Outcomes and mean stay of the animals that came with and without a name and stayed a year at most.
SELECT has_name, outcome_category, count(*) AS count, round(avg(length_of_stay_days), 1) AS avg_los_days
FROM fact_animal
WHERE length_of_stay_days <= 365
GROUP BY ALL
ORDER BY has_name, count DESC, outcome_category
