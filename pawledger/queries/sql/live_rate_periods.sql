-- uses: clean_outcomes
SELECT date_trunc('week', outcome_date)::DATE - 7 * weeks_back::INT AS period_start, animal_type,
    count(*) AS total_outcomes, count(*) FILTER (is_live_outcome) AS live_outcomes,
    round(1000 * live_outcomes / total_outcomes) / 10 AS live_outcome_rate_pct,
    live_outcome_rate_pct < 90 AS below_target
FROM clean_outcomes, range(4) AS periods (weeks_back) WHERE animal_type IN ('Dog', 'Cat') GROUP BY 1, 2
