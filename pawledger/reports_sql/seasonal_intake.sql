-- Dogs and cats by the calendar month of their latest intake, all years pooled.
SELECT intake_season, intake_month, animal_type, count(*) AS intake_count
FROM fact_animal
WHERE animal_type IN ('Dog', 'Cat')
GROUP BY ALL
ORDER BY intake_month, animal_type
