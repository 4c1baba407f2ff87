-- uses: walked_pages, landing_progress, page_records
SELECT portal_id, feed, page_offset + record_no AS record_offset, page_records.* EXCLUDE (response_id, record_no),
    page_offset, state, next_offset
FROM walked_pages JOIN landing_progress USING (portal_id, feed) JOIN page_records USING (response_id) WHERE accepted
