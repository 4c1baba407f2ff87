-- uses: monthly_intake_change
WITH usual AS (
    SELECT month_start, animal_type, intake_count, median(intake_count) OVER earlier AS usual_count
    FROM monthly_intake_change
    WINDOW earlier AS (
        PARTITION BY animal_type, month(month_start) ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 3
)
SELECT *, (intake_count - usual_count) / sqrt(usual_count + 1) AS score
FROM usual WHERE abs(score) >= 3 AND 4 * abs(intake_count - usual_count) >= usual_count
