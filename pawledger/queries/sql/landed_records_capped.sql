-- uses: accepted_records
SELECT * EXCLUDE (record, page_offset, state, next_offset) FROM accepted_records
WHERE page_offset < 12 AND (state = 'complete' OR next_offset >= 12)
