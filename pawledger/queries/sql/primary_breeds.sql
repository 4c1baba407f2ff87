-- uses: present_values
WITH texts AS (
    SELECT breed, replace(split_part(breed, '/', 1), ' Mix', '') AS head, count(*) AS record_count
    FROM present_values GROUP BY ALL
)
SELECT breed,
    coalesce(nullif(regexp_replace(head, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'Unknown') AS primary_breed,
    coalesce(breed LIKE '%Mix%' OR breed LIKE '%/%', false) AS is_mix, record_count
FROM texts
