-- uses: clean_intakes
SELECT *, lower(regexp_replace(found_location, '[\s\v\x85\pZ]+', ' ', 'g').trim(' ')) AS place
FROM clean_intakes WHERE place != ''
