-- The uploaded categories, brands and scores that are not allowed.
WITH uploads AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows
)
SELECT import_id, 'category' AS field_name, doc ->> 'category' AS bad_value
FROM uploads
WHERE row_type = 'EQUIPMENT' AND upper(rtrim(bad_value, ' '))
      NOT IN ('HELMET', 'GOGGLES', 'SKIS', 'SKI BOOTS', 'SNOWBOARD', 'SNOWBOARD BOOTS')
UNION ALL
SELECT import_id, 'brand', doc ->> 'brand' AS bad_value
FROM uploads
WHERE row_type = 'EQUIPMENT'
  AND upper(rtrim(bad_value, ' ')) NOT IN ('SALOMON', 'ATOMIC', 'HEAD', 'ROSSIGNOL')
UNION ALL
SELECT import_id, 'rating', doc ->> 'rating' AS bad_value
FROM uploads WHERE row_type = 'RATING' AND NOT regexp_full_match(bad_value, '0*[0-5]|-0+')
