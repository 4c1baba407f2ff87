-- uses: located_intakes
WITH gaps AS (
    SELECT place, animal_type, intake_datetime,
        intake_datetime - lag(intake_datetime) OVER (PARTITION BY place, animal_type ORDER BY intake_datetime) AS gap
    FROM located_intakes WHERE animal_type NOTNULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTES)
        OVER (PARTITION BY place, animal_type ORDER BY intake_datetime) AS group_no
    FROM gaps
)
SELECT place, animal_type, min(intake_datetime) AS first_intake, max(intake_datetime) AS last_intake,
    count(*) AS intake_count
FROM numbered GROUP BY place, animal_type, group_no HAVING count(*) >= 3
