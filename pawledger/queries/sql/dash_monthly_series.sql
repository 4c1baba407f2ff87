-- uses: monthly_intake_trend
SELECT make_date(year, month, 1) AS date, animal_type, intake_count
FROM monthly_intake_trend WHERE animal_type IN ('Dog', 'Cat')
