-- uses: fact_animal over records_with_portal_ids
WITH shelters AS (
    SELECT split_part(animal_id, ':', 1)::BIGINT AS portal_id, animal_type, count(*) AS animal_count,
        sum(is_live_outcome)::BIGINT AS live_outcomes, round(1000 * live_outcomes / animal_count) / 10 AS rate,
        round(avg(10 * length_of_stay_days) FILTER (length_of_stay_days <= 730)) / 10 AS avg_los_days
    FROM fact_animal_over_records_with_portal_ids WHERE animal_type IN ('Dog', 'Cat') GROUP BY 1, 2
)
SELECT portal_id, animal_type,
    row_number() OVER (PARTITION BY animal_type ORDER BY rate DESC, animal_count DESC, portal_id)::INT AS position,
    animal_count, live_outcomes, rate AS live_outcome_rate_pct,
    (SELECT round(1000 * sum(p.live_outcomes) / sum(p.animal_count)) / 10 FROM shelters AS p
        WHERE p.animal_type = s.animal_type AND p.portal_id != s.portal_id) AS peer_rate_pct,
    rate >= 90 AS meets_target, avg_los_days
FROM shelters AS s
