-- uses: feed_records
WITH texts AS (
    SELECT feed, source_seq, upper(regexp_replace(datetime, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM feed_records
), forms AS (
    SELECT *,
        regexp_extract(
            text, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
            ['y', 'm', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS iso,
        regexp_extract(
            text, '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d)(?: ([AP])M)?)?)?$',
            ['m', 'd', 'y', 'h', 'mi', 's', 'half']) AS us
    FROM texts
), parts AS (
    SELECT
        feed,
        source_seq,
        try_cast(concat_ws('-', iso.y || us.y, iso.m || us.m, iso.d || us.d) AS DATE) AS written_date,
        ('0' || iso.h || us.h)::INT AS h,
        ('0' || iso.mi || us.mi)::INT AS mi,
        ('0' || iso.s || us.s)::INT AS s,
        rpad(iso.fraction, 6, '0')::INT AS micros,
        us.half AS half,
        ('0' || iso.zone_m)::INT AS zone_m,
        (('0' || iso.zone_h)::INT * 60 + zone_m) * if(iso.sign = '-', -1, 1) AS ahead
    FROM forms
)
SELECT feed, source_seq,
    CASE WHEN year(written_date) BETWEEN 1678 AND 2261 AND if(half = '', h < 24, h BETWEEN 1 AND 12)
        AND mi < 60 AND s < 60 AND zone_m < 60 AND abs(ahead) <= 18 * 60
    THEN written_date::TIMESTAMP + to_hours(CASE half WHEN 'A' THEN h % 12 WHEN 'P' THEN h % 12 + 12 ELSE h END)
        + to_minutes(mi - ahead) + to_microseconds(s * 1000000 + micros)
    END AS event_time
FROM parts
