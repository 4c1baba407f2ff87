-- The mean stay per intake type and species, without stays of over two years and small groups.
WITH usual AS (
    SELECT intake_type, animal_type, length_of_stay_days AS days FROM fact_animal WHERE length_of_stay_days <= 730
)
SELECT intake_type, animal_type, count(*) AS animal_count, round(avg(days), 1) AS avg_los_days
FROM usual
GROUP BY ALL
HAVING count(intake_type) >= 50
ORDER BY avg_los_days DESC, intake_type, animal_type NULLS FIRST
