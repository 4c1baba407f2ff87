-- uses: fact_animal
SELECT animal_type, outcome_category, len(days) AS animal_count, days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days, days[(99 * len(days) + 99) // 100] AS p99_days, days[-1] AS max_days
FROM (SELECT animal_type, outcome_category, list_sort(list(length_of_stay_days)) AS days FROM fact_animal GROUP BY ALL)
