-- uses: agg_monthly_intake
FROM agg_monthly_intake WHERE year >= 2018
