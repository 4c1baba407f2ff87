-- uses: pet_stays
SELECT primary_breed, animal_type, count(*) AS animals, count(*) FILTER (outcome_category = 'Adoption') AS adoptions
FROM pet_stays WHERE primary_breed != 'Unknown' GROUP BY ALL
