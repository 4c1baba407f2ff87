-- The records with null for every missing marker.
-- uses: feed_records, missing_markers
SELECT
    feed,
    source_seq,
    CASE WHEN NOT list_contains(markers, COLUMNS(r.* EXCLUDE (feed, source_seq)))
        THEN COLUMNS(r.* EXCLUDE (feed, source_seq)) END AS '\0'
FROM feed_records AS r, missing_markers
