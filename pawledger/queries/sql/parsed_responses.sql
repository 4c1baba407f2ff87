-- The responses with their records, which are null for a bad one.
WITH arrays AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
    FROM feed_pages
)
SELECT * EXCLUDE (elements),
    if(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements), elements, NULL) AS records
FROM arrays
