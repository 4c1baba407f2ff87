-- uses: accepted_records
SELECT * EXCLUDE (record, page_offset, state, next_offset) FROM accepted_records WHERE state = 'complete'
