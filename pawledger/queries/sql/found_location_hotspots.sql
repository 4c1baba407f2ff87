-- uses: located_intakes
SELECT intake_year, animal_type,
    row_number() OVER (PARTITION BY intake_year, animal_type ORDER BY count(*) DESC, place)::INT AS position,
    place, count(*) AS intake_count, count(DISTINCT animal_id) AS animal_count
FROM located_intakes WHERE animal_type NOTNULL GROUP BY intake_year, animal_type, place QUALIFY position <= 10
