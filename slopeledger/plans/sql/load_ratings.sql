-- The status of every uploaded rating, and the values of those loaded.
WITH uploads AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows
),
checked AS (
    SELECT import_id, rental_id, employee_id, doc ->> 'rating' AS score, doc ->> 'review' AS words,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN rental_id IS NULL OR employee_id IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(score, '0*[0-5]|-0+') OR length(words) > 100
                     THEN 'bad_value'
                WHEN rental_id NOT IN (SELECT rental_id FROM rentals)
                     OR employee_id NOT IN (SELECT employee_id FROM employees) THEN 'orphan'
           END AS fault
    FROM uploads WHERE row_type = 'RATING'
),
loaded AS (
    SELECT import_id, try_cast(score AS INTEGER) AS rating, words AS review
    FROM checked ANTI JOIN ratings USING (rental_id, employee_id)
    WHERE fault IS NULL
    QUALIFY import_id = min(import_id) OVER (PARTITION BY rental_id, employee_id)
)
SELECT import_id, c.rental_id, c.employee_id,
       coalesce(c.fault, if(l.import_id IS NULL, 'duplicate', 'accepted')) AS status,
       l.rating, l.review
FROM checked c LEFT JOIN loaded l USING (import_id)
