-- uses: animal_events
SELECT o.animal_type, o.outcome_category, n.feed NOTNULL AS came_back, n.intake_type AS next_intake_type,
    count(*) AS outcome_count, avg(date_sub('day', o.event_time, n.event_time)::DOUBLE) AS avg_days_away,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY o.animal_type, o.outcome_category)) / 10 AS pct_of_category
FROM animal_events AS o LEFT JOIN animal_events AS n ON n.animal_id = o.animal_id AND n.event_no = o.event_no + 1
WHERE o.feed = 'outcomes' AND n.feed IS DISTINCT FROM 'outcomes'
    AND NOT regexp_full_match(o.animal_id, '[\s\v\x85\pZ]*([Aa]0{10})?[\s\v\x85\pZ]*')
GROUP BY 1, 2, 3, 4
