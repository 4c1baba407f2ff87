-- uses: agg_monthly_intake, agg_monthly_intake over changed_records
SELECT year, month, animal_type, coalesce(was.intake_count, 0) AS old_count, coalesce(now.intake_count, 0) AS new_count,
    new_count - old_count AS difference
FROM agg_monthly_intake AS was
FULL JOIN agg_monthly_intake_over_changed_records AS now USING (year, month, animal_type)
