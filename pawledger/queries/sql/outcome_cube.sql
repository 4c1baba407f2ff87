-- uses: fact_animal
SELECT grouping(outcome_year, animal_type, age_group, intake_type)::INT AS rolled_up,
    outcome_year, animal_type, age_group, intake_type, count(*) AS animal_count,
    count(*) FILTER (outcome_category = 'Adoption') AS adoptions,
    count(*) FILTER (is_live_outcome = 1) AS live_outcomes,
    count(DISTINCT primary_breed) AS breed_count, avg(length_of_stay_days::DOUBLE) AS avg_los_days
FROM fact_animal GROUP BY CUBE (outcome_year, animal_type, age_group, intake_type) HAVING count(*) > 0
