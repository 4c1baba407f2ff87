-- uses: clean_records
SELECT dayname(slot) AS day_name, hour(slot)::INT AS hour_of_day, count(*) FILTER (feed = 'intakes') AS intake_count,
    count(*) FILTER (feed = 'outcomes') AS outcome_count, intake_count - outcome_count AS net_arrivals
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week (slot)
LEFT JOIN clean_records ON event_dow = dayname(slot) AND hour(event_time) = hour(slot)
GROUP BY slot
