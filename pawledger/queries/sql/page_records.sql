-- uses: parsed_responses
SELECT
    response_id,
    record_no::INT AS record_no,
    record,
    record ->> 'animal_id' AS animal_id,
    record ->> 'name' AS name,
    record ->> 'datetime' AS datetime,
    record ->> 'monthyear' AS monthyear,
    record ->> 'found_location' AS found_location,
    record ->> 'intake_type' AS intake_type,
    record ->> 'intake_condition' AS intake_condition,
    record ->> 'animal_type' AS animal_type,
    record ->> 'sex_upon_intake' AS sex_upon_intake,
    record ->> 'age_upon_intake' AS age_upon_intake,
    record ->> 'breed' AS breed,
    record ->> 'color' AS color,
    record ->> 'date_of_birth' AS date_of_birth,
    record ->> 'outcome_type' AS outcome_type,
    record ->> 'outcome_subtype' AS outcome_subtype,
    record ->> 'sex_upon_outcome' AS sex_upon_outcome,
    record ->> 'age_upon_outcome' AS age_upon_outcome
FROM (SELECT response_id, unnest(range(len(records))) AS record_no, unnest(records) AS record FROM parsed_responses)
