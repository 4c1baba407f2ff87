-- uses: dog_breed_adoption_rate
SELECT row_number() OVER (ORDER BY adoption_rate_pct, primary_breed)::INT AS position, primary_breed,
    adoption_rate_pct, adoption_rate_pct < 50 AS below_target
FROM dog_breed_adoption_rate
