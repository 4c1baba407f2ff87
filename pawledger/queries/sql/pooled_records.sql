-- uses: landed_records
SELECT row_number() OVER (ORDER BY portal_id, record_offset) AS source_seq, * EXCLUDE (portal_id, record_offset)
FROM landed_records WHERE feed IN ('intakes', 'outcomes')
