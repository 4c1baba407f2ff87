-- uses: pet_stays
SELECT intake_season, intake_month, animal_type, count(*) AS intake_count FROM pet_stays GROUP BY ALL
