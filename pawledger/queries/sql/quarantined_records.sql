-- uses: feed_records, present_values, parse_event_times
SELECT feed, source_seq, r.animal_id, r.datetime,
    if(regexp_matches(v.datetime, '[^\s\v\x85\pZ]'), 'invalid_datetime', 'missing_datetime') AS reason
FROM feed_records AS r JOIN present_values AS v USING (feed, source_seq) JOIN parse_event_times USING (feed, source_seq)
WHERE event_time IS NULL
