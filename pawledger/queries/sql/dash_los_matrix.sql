-- uses: los_by_intake_type
SELECT row_number() OVER (ORDER BY dog, intake_type)::INT AS position, *
FROM (
    SELECT intake_type, max(if(animal_type = 'Cat', avg_los_days, 0)) AS cat,
        max(if(animal_type = 'Dog', avg_los_days, 0)) AS dog
    FROM los_by_intake_type WHERE animal_type IN ('Dog', 'Cat') GROUP BY ALL
)
