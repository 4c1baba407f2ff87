-- uses: changed_feeds
SELECT * EXCLUDE (changed_at) FROM changed_feeds
