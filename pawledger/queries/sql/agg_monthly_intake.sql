-- uses: clean_intakes
SELECT intake_year AS year, intake_month AS month, animal_type, count(*) AS intake_count
FROM clean_intakes WHERE animal_type NOTNULL GROUP BY ALL
