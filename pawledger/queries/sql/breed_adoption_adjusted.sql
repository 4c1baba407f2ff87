-- uses: fact_animal
WITH dogs AS (
    SELECT primary_breed, (outcome_category = 'Adoption')::INT AS adopted,
        avg(adopted) OVER (PARTITION BY age_group, intake_type) AS chance
    FROM fact_animal WHERE animal_type = 'Dog'
)
SELECT primary_breed, count(*) AS total, sum(adopted)::BIGINT AS adoptions, fsum(chance) AS expected_adoptions,
    adoptions / nullif(expected_adoptions, 0) AS adoption_ratio
FROM dogs WHERE primary_breed != 'Unknown' GROUP BY primary_breed HAVING count(*) >= 100
