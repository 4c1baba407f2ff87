-- uses: los_by_intake_type_range
SELECT * EXCLUDE (min_los_days, max_los_days) FROM los_by_intake_type_range
