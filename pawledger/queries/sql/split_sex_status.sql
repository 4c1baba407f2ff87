-- uses: present_values
WITH texts AS (
    SELECT if(feed = 'intakes', sex_upon_intake, sex_upon_outcome) AS sex_text, count(*) AS record_count
    FROM present_values GROUP BY ALL
), read AS (
    SELECT *, regexp_extract_all(sex_text, '[^\s\v\x85\pZ]+') AS words FROM texts
)
SELECT sex_text, if(len(words) = 2, words[1], 'Unknown') AS neuter_status,
    if(len(words) IN (1, 2), words[-1], 'Unknown') AS sex, record_count
FROM read
