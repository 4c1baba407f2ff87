-- Intakes per month and species in recent years.
SELECT *
FROM agg_monthly_intake
WHERE year >= 2018
ORDER BY ALL
