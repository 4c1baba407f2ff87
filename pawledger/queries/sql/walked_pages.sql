-- Each page's newest response, and whether the walk along its feed accepts it.
-- uses: parsed_responses
WITH newest AS (
    SELECT DISTINCT ON (portal_id, feed, page_offset) * FROM parsed_responses ORDER BY fetched_at DESC, response_id DESC
), judged AS (
    SELECT *, coalesce(len(records) < page_limit, false) AS is_short,
        page_offset IS NOT DISTINCT FROM
            sum(len(records)) OVER (PARTITION BY portal_id, feed ORDER BY page_offset) - len(records) AS fits
    FROM newest
)
SELECT *, fits AND coalesce(bool_and(fits AND NOT is_short) OVER earlier, true) AS accepted
FROM judged
WINDOW earlier AS (PARTITION BY portal_id, feed ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
