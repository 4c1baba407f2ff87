SELECT 'intakes' AS feed, * FROM intakes_raw
UNION ALL BY NAME
SELECT 'outcomes' AS feed, * FROM outcomes_raw
