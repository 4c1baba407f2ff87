-- The landed records, each id led by its portal so that none matches across portals.
-- uses: landed_records, missing_markers
SELECT row_number() OVER (ORDER BY portal_id, record_offset) AS source_seq, r.* EXCLUDE (portal_id, record_offset)
    REPLACE (concat(portal_id, ':', if(list_contains(markers, animal_id), NULL, animal_id)) AS animal_id)
FROM landed_records AS r, missing_markers WHERE feed IN ('intakes', 'outcomes')
