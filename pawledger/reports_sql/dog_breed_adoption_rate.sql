-- The fifteen dog breeds most likely to be adopted, among those with a hundred dogs or more.
WITH breeds AS (
    SELECT primary_breed, count(*) AS total, count_if(outcome_category = 'Adoption') AS adoptions
    FROM fact_animal
    WHERE primary_breed != 'Unknown' AND animal_type = 'Dog'
    GROUP BY ALL
)
SELECT *, round(100D * adoptions / total, 1) AS adoption_rate_pct
FROM breeds
WHERE total >= 100
ORDER BY adoption_rate_pct DESC, primary_breed
LIMIT 15
