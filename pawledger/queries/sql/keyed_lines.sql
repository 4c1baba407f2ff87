-- uses: exported_lines
SELECT *,
    CASE report
        WHEN 'monthly_intake_trend' THEN cells[1:3]
        WHEN 'dog_breed_adoption_rate' THEN cells[1:1]
        WHEN 'seasonal_intake' THEN cells[2:3]
        ELSE cells[1:2]
    END AS key
FROM exported_lines WHERE line_no > 0
