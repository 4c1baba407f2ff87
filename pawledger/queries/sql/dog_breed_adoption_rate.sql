-- uses: pet_breeds
SELECT primary_breed, animals AS total, adoptions, round(1000 * adoptions / animals) / 10 AS adoption_rate_pct
FROM pet_breeds WHERE animal_type = 'Dog' AND animals >= 100
QUALIFY row_number() OVER (ORDER BY adoption_rate_pct DESC, primary_breed) <= 15
