-- uses: agg_monthly_intake
WITH dated AS (
    SELECT make_date(year, month, 1) AS month_start, animal_type, intake_count FROM agg_monthly_intake
), calendar AS (
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
          FROM dated), (SELECT DISTINCT animal_type FROM dated)
), filled AS (
    SELECT month_start, animal_type, coalesce(intake_count, 0) AS intake_count
    FROM calendar LEFT JOIN dated USING (month_start, animal_type)
)
SELECT *, avg(intake_count) OVER (series ROWS 2 PRECEDING) AS avg_3mo,
    lag(intake_count, 12) OVER series AS prior_year_count,
    round(1000 * (intake_count - prior_year_count) / nullif(prior_year_count, 0)) / 10 + 0 AS change_pct
FROM filled WINDOW series AS (PARTITION BY animal_type ORDER BY month_start)
