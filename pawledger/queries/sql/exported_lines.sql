-- uses: monthly_intake_trend, outcome_distribution, los_by_intake_type, top_breeds_by_volume
-- uses: dog_breed_adoption_rate, seasonal_intake, live_outcome_rate_by_year, named_vs_unnamed
WITH headers (report, header) AS (VALUES
    ('monthly_intake_trend', 'year,month,animal_type,intake_count'),
    ('outcome_distribution', 'animal_type,outcome_category,outcome_count,pct_of_type'),
    ('los_by_intake_type', 'intake_type,animal_type,animal_count,avg_los_days'),
    ('top_breeds_by_volume', 'primary_breed,animal_type,total_intakes'),
    ('dog_breed_adoption_rate', 'primary_breed,total,adoptions,adoption_rate_pct'),
    ('seasonal_intake', 'intake_season,intake_month,animal_type,intake_count'),
    ('live_outcome_rate_by_year', 'year,animal_type,total_outcomes,live_outcomes,live_outcome_rate_pct'),
    ('named_vs_unnamed', 'has_name,outcome_category,count,avg_los_days')
), lines (report, line_no, cells) AS (
    SELECT report, 0, string_split(header, ',') FROM headers
    UNION ALL SELECT 'monthly_intake_trend', row_number() OVER (ORDER BY year, month, animal_type),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM monthly_intake_trend
    UNION ALL SELECT 'outcome_distribution', row_number() OVER (ORDER BY animal_type, -outcome_count, outcome_category),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM outcome_distribution
    UNION ALL SELECT 'los_by_intake_type',
        row_number() OVER (ORDER BY -avg_los_days, intake_type, animal_type NULLS FIRST),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM los_by_intake_type
    UNION ALL SELECT 'top_breeds_by_volume', row_number() OVER (ORDER BY -total_intakes, primary_breed, animal_type),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM top_breeds_by_volume
    UNION ALL SELECT 'dog_breed_adoption_rate', row_number() OVER (ORDER BY -adoption_rate_pct, primary_breed),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM dog_breed_adoption_rate
    UNION ALL SELECT 'seasonal_intake', row_number() OVER (ORDER BY intake_month, animal_type),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM seasonal_intake
    UNION ALL SELECT 'live_outcome_rate_by_year', row_number() OVER (ORDER BY year, animal_type),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM live_outcome_rate_by_year
    UNION ALL SELECT 'named_vs_unnamed', row_number() OVER (ORDER BY has_name, -count, outcome_category),
        [UNPACK(COLUMNS(*)::VARCHAR)] FROM named_vs_unnamed
)
SELECT report, line_no::INT AS line_no, [coalesce(cell, '') FOR cell IN cells] AS cells FROM lines
