-- uses: live_outcome_rate_by_year
SELECT year, animal_type, live_outcome_rate_pct, live_outcome_rate_pct >= 90 AS meets_target
FROM live_outcome_rate_by_year
