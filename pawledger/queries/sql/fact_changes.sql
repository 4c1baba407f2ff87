-- uses: fact_animal, fact_animal over changed_records
SELECT unnest(coalesce(new_row, old_row)),
    CASE WHEN old_row IS NULL THEN 'insert' WHEN new_row IS NULL THEN 'delete'
        WHEN old_row IS DISTINCT FROM new_row THEN 'update' ELSE 'unchanged' END AS action
FROM (SELECT f AS old_row FROM fact_animal AS f)
FULL JOIN (SELECT f AS new_row FROM fact_animal_over_changed_records AS f)
    ON old_row.animal_id IS NOT DISTINCT FROM new_row.animal_id
