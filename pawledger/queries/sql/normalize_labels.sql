-- DuckDB has no title case, so the letters whose title case is not their upper case are listed.
-- uses: present_values
WITH spellings AS (
    SELECT feed, column_name, raw_value, count(*) AS record_count
    FROM (UNPIVOT present_values ON name, intake_type, intake_condition, animal_type, outcome_type, outcome_subtype
          INTO NAME column_name VALUE raw_value)
    WHERE (feed, column_name) != ('outcomes', 'name') GROUP BY ALL
), runs AS (
    SELECT *, regexp_extract_all(
        regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+') AS runs
    FROM spellings
)
SELECT feed, column_name, raw_value,
    coalesce(array_to_string([
        upper(run[1]).translate('ǄǇǊǱ', 'ǅǈǋǲ').replace('ẞ', 'Ss') || lower(regexp_replace(run[2:], 'Σ$', 'ς'))
        FOR run IN runs], ''), '') AS clean_value,
    record_count
FROM runs
