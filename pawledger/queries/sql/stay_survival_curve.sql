-- uses: visits, clean_records
WITH lengths AS (
    SELECT animal_type,
        date_sub('day', intake_datetime, coalesce(outcome_datetime, observed_until))::INT AS stay_days,
        count(outcome_seq) AS departures, count(*) - count(outcome_seq) AS censored
    FROM visits, (SELECT max(event_time) AS observed_until FROM clean_records)
    WHERE status != 'superseded' AND animal_type NOTNULL GROUP BY ALL
), risks AS (
    SELECT animal_type, stay_days,
        sum(departures + censored) OVER (PARTITION BY animal_type ORDER BY stay_days DESC)::BIGINT AS at_risk,
        departures, censored
    FROM lengths
)
SELECT *,
    list_product(list(1 - departures / at_risk) OVER (PARTITION BY animal_type ORDER BY stay_days)) AS still_in_care
FROM risks
