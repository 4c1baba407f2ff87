-- uses: clean_intakes, clean_outcomes
SELECT outcome_year, o.animal_type, count(*) AS adoptions,
    count(*) FILTER (intake_datetime <= outcome_datetime + INTERVAL 30 DAYS) AS returned_30,
    count(*) FILTER (intake_datetime <= outcome_datetime + INTERVAL 365 DAYS) AS returned_365,
    round(1000 * returned_365 / adoptions) / 10 AS return_rate_pct
FROM clean_outcomes AS o
ASOF LEFT JOIN clean_intakes AS i ON i.animal_id = o.animal_id AND outcome_datetime < intake_datetime
WHERE outcome_category = 'Adoption' AND o.animal_id NOTNULL GROUP BY 1, 2
