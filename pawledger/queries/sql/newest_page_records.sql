-- uses: parsed_responses, page_records
WITH winners AS (
    SELECT DISTINCT ON (portal_id, feed, page_offset) * FROM parsed_responses
    WHERE records NOTNULL ORDER BY fetched_at DESC, response_id DESC
)
SELECT portal_id, feed, page_offset, record_no, page_records.* EXCLUDE (record_no, record)
FROM winners JOIN page_records USING (response_id)
