-- The twenty known breeds with the most animals, dogs and cats together.
SELECT primary_breed, animal_type, count(*) AS total_intakes
FROM fact_animal
WHERE primary_breed != 'Unknown' AND animal_type IN ('Dog', 'Cat')
GROUP BY ALL
ORDER BY total_intakes DESC, primary_breed, animal_type
LIMIT 20
