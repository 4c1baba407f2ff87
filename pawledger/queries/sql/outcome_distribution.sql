-- Rates and means are rounded as whole tenths, where halves are exact.
-- uses: agg_outcome_summary
SELECT animal_type, outcome_category, outcome_count, round(1000 * outcome_count / nullif(whole, 0)) / 10 AS pct_of_type
FROM agg_outcome_summary
JOIN (SELECT animal_type, sum(outcome_count) AS whole FROM agg_outcome_summary GROUP BY ALL) USING (animal_type)
