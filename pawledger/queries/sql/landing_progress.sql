-- uses: walked_pages
WITH feeds AS (
    SELECT portal_id, feed, bool_or(accepted AND is_short) AS complete, count(*) FILTER (accepted) AS pages_accepted,
        sum(if(accepted, len(records), 0))::BIGINT AS next_offset, list(page_offset) FILTER (records IS NULL) AS bad
    FROM walked_pages GROUP BY ALL
)
SELECT portal_id, feed,
    CASE WHEN complete THEN 'complete' WHEN list_contains(bad, next_offset) THEN 'failed' ELSE 'missing' END AS state,
    pages_accepted, next_offset
FROM feeds
