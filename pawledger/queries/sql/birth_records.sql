-- uses: raw_records
SELECT * REPLACE (date_of_birth AS datetime) FROM raw_records WHERE feed = 'outcomes'
