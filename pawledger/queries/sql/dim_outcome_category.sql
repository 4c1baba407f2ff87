-- uses: fact_animal
SELECT row_number() OVER (ORDER BY outcome_category) AS outcome_category_id, *
FROM (SELECT DISTINCT outcome_category, is_live_outcome FROM fact_animal)
