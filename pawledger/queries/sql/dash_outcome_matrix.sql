-- uses: outcome_distribution
WITH pets AS (FROM outcome_distribution WHERE animal_type IN ('Dog', 'Cat'))
SELECT
    animal_type,
    max(if(outcome_category = 'Adoption', outcome_count, 0)) AS adoption,
    max(if(outcome_category = 'Transfer', outcome_count, 0)) AS transfer,
    max(if(outcome_category = 'Return to Owner', outcome_count, 0)) AS return_to_owner,
    max(if(outcome_category = 'Euthanasia', outcome_count, 0)) AS euthanasia,
    max(if(outcome_category = 'Died', outcome_count, 0)) AS died,
    max(if(outcome_category = 'Other', outcome_count, 0)) AS other,
    (SELECT list(outcome_category ORDER BY total DESC, outcome_category)
     FROM (SELECT outcome_category, sum(outcome_count) AS total FROM pets GROUP BY ALL)) AS category_order
FROM pets GROUP BY animal_type
