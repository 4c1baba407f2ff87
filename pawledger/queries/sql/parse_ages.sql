-- uses: present_values
WITH texts AS (
    SELECT age_upon_intake AS age_text, count(*) AS record_count FROM present_values WHERE feed = 'intakes' GROUP BY ALL
), read AS (
    SELECT *,
        string_split(lower(regexp_replace(age_text, '[\s\v\x85\pZ]+', ' ', 'g').trim(' ')), ' ') AS words,
        if(regexp_full_match(words[1], '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(words[1] AS DOUBLE), NULL)
            * CASE regexp_replace(words[2], 's$', '')
                WHEN 'year' THEN 365 WHEN 'month' THEN 30 WHEN 'week' THEN 7 WHEN 'day' THEN 1 END AS age_days
    FROM texts
)
SELECT age_text, age_days, round_even(age_days / 365 * 10, 0) / 10 + 0 AS age_years,
    coalesce(
        ['< 3 months', '3-12 months', '1-3 years', '3-7 years', '7+ years'][
            1 + (age_days >= 90)::INT + (age_days >= 365)::INT + (age_days >= 1095)::INT + (age_days >= 2555)::INT],
        'Unknown') AS age_group,
    record_count
FROM read
