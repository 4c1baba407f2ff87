-- uses: exported_lines, monthly_intake_rolling, los_by_intake_type_range
WITH lines (report, line_no, cells) AS (
    SELECT * FROM exported_lines WHERE report NOT IN ('monthly_intake_trend', 'los_by_intake_type')
    UNION ALL SELECT 'monthly_intake_rolling', 0, ['year', 'month', 'animal_type', 'intake_count', 'rolling_3mo_avg']
    UNION ALL SELECT 'monthly_intake_rolling', row_number() OVER (ORDER BY year, month, animal_type),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM monthly_intake_rolling
    UNION ALL SELECT 'los_by_intake_type_range', 0,
        ['intake_type', 'animal_type', 'animal_count', 'avg_los_days', 'min_los_days', 'max_los_days']
    UNION ALL SELECT 'los_by_intake_type_range',
        row_number() OVER (ORDER BY -avg_los_days, intake_type, animal_type NULLS FIRST),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM los_by_intake_type_range
)
SELECT report, line_no::INT AS line_no, [coalesce(cell, '') FOR cell IN cells] AS cells FROM lines
