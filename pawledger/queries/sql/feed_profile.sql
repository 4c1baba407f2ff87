-- uses: feed_records, missing_markers
WITH expected AS (
    SELECT 'intakes' AS feed, column_name FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM intakes_raw)
    UNION ALL SELECT 'outcomes', column_name FROM (DESCRIBE SELECT * EXCLUDE (source_seq) FROM outcomes_raw)
), counted AS (
    SELECT feed, column_name, value, list_contains(markers, value) AS marker, count(*) AS uses
    FROM feed_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed, source_seq)))),
        missing_markers
    GROUP BY ALL
)
SELECT feed, column_name,
    coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(uses) FILTER (marker), 0)::BIGINT AS marker_count,
    count(*) FILTER (NOT marker) AS distinct_count,
    (max(length(value)) FILTER (NOT marker))::INT AS max_length,
    first(value ORDER BY uses DESC, value) FILTER (NOT marker) AS top_value,
    max(uses) FILTER (NOT marker) AS top_count
FROM expected LEFT JOIN counted USING (feed, column_name) GROUP BY ALL
