-- uses: animal_events
WITH marked AS (
    SELECT *, [animal_type, primary_breed, neuter_status] AS traits,
        traits IS DISTINCT FROM lag(traits) OVER (PARTITION BY animal_id ORDER BY event_no) AS starts
    FROM animal_events
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY animal_id ORDER BY event_no) AS version_no FROM marked
)
SELECT animal_id, version_no, animal_type, primary_breed, neuter_status, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY animal_id ORDER BY version_no) AS valid_to, count(*) AS event_count
FROM numbered GROUP BY 1, 2, 3, 4, 5
