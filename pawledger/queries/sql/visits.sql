-- uses: animal_events
SELECT
    i.source_seq AS intake_seq,
    i.animal_id,
    row_number() OVER (PARTITION BY i.animal_id ORDER BY i.event_no) AS visit_no,
    i.animal_type,
    i.event_time AS intake_datetime,
    CASE n.feed WHEN 'outcomes' THEN 'closed' WHEN 'intakes' THEN 'superseded' ELSE 'open' END AS status,
    if(status = 'closed', n.source_seq, NULL) AS outcome_seq,
    if(status = 'closed', n.event_time, NULL) AS outcome_datetime,
    if(status = 'closed', n.outcome_category, NULL) AS outcome_category,
    date_sub('day', intake_datetime, outcome_datetime)::INT AS length_of_stay_days
FROM animal_events AS i LEFT JOIN animal_events AS n ON n.animal_id = i.animal_id AND n.event_no = i.event_no + 1
WHERE i.feed = 'intakes'
