-- uses: raw_records
WITH versions AS (
    SELECT feed, source_seq, NULL::TIMESTAMP AS changed_at, * EXCLUDE (feed, source_seq) FROM raw_records
    UNION ALL BY NAME SELECT 'intakes' AS feed, * FROM intake_changes
    UNION ALL BY NAME SELECT 'outcomes' AS feed, * FROM outcome_changes
)
SELECT * EXCLUDE (change_id, is_deleted) FROM versions
QUALIFY row_number() OVER (PARTITION BY feed, source_seq ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND is_deleted IS NOT TRUE
