-- uses: visits
WITH counted AS (
    SELECT animal_type, intake_datetime::DATE AS came, outcome_datetime::DATE AS went
    FROM visits WHERE status != 'superseded' AND animal_type NOTNULL
), calendar AS (
    SELECT unnest(generate_series(min(came), max(greatest(came, went)), INTERVAL 1 DAY))::DATE AS census_date
    FROM counted
), days AS (
    SELECT census_date, animal_type,
        (SELECT count(*) FROM counted AS v WHERE v.animal_type = s.animal_type AND came = census_date) AS arrivals,
        (SELECT count(*) FROM counted AS v WHERE v.animal_type = s.animal_type AND went = census_date) AS departures
    FROM calendar, (SELECT DISTINCT animal_type FROM counted) AS s
)
SELECT *, sum(arrivals - departures) OVER (PARTITION BY animal_type ORDER BY census_date)::BIGINT AS in_care FROM days
