-- uses: fact_animal
FROM fact_animal WHERE animal_type = 'Dog' OR animal_type = 'Cat'
