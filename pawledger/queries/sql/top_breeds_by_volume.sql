-- uses: pet_breeds
SELECT primary_breed, animal_type, animals AS total_intakes
FROM pet_breeds QUALIFY row_number() OVER (ORDER BY animals DESC, primary_breed, animal_type) <= 20
