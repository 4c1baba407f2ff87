-- uses: top_breeds_by_volume
SELECT row_number() OVER (ORDER BY total_intakes, primary_breed)::INT AS position, primary_breed, total_intakes
FROM (FROM top_breeds_by_volume WHERE animal_type = 'Dog' ORDER BY total_intakes DESC, primary_breed LIMIT 15)
