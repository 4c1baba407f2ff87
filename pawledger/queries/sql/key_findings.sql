-- uses: outcome_distribution, live_outcome_rate_by_year, top_breeds_by_volume, dog_breed_adoption_rate
-- uses: los_by_intake_type
SELECT 'outcome_mix' AS section,
    row_number() OVER (ORDER BY animal_type, -outcome_count, outcome_category)::INT AS position,
    animal_type, outcome_category AS label, pct_of_type AS figure, outcome_count AS amount
FROM outcome_distribution
UNION ALL
SELECT 'recent_live_rate', row_number() OVER (ORDER BY year)::INT, animal_type, year::VARCHAR, live_outcome_rate_pct,
    floor(live_outcome_rate_pct / 5)::BIGINT
FROM (FROM live_outcome_rate_by_year WHERE animal_type = 'Dog' ORDER BY year DESC LIMIT 6)
UNION ALL
SELECT 'top_dog_volume', row_number() OVER (ORDER BY -total_intakes, primary_breed)::INT AS n, animal_type,
    primary_breed, NULL, total_intakes
FROM top_breeds_by_volume WHERE animal_type = 'Dog' QUALIFY n <= 5
UNION ALL
SELECT 'top_dog_adoption', row_number() OVER (ORDER BY -adoption_rate_pct, primary_breed)::INT AS n, 'Dog',
    primary_breed, adoption_rate_pct, total
FROM dog_breed_adoption_rate QUALIFY n <= 5
UNION ALL
SELECT 'longest_stays', row_number() OVER (ORDER BY -avg_los_days, intake_type, animal_type NULLS FIRST)::INT AS n,
    animal_type, intake_type, avg_los_days, NULL
FROM los_by_intake_type QUALIFY n <= 6
