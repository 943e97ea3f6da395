-- The status of every payment entered by hand, and the values of those loaded.
WITH uploads AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows
),
texts AS (
    SELECT import_id, rental_id, doc, doc ->> 'amount' AS sum_text,
           doc ->> 'payment_date' AS date_text, json_exists(doc, '$.payment_date') AS is_dated,
           if(is_dated, try_cast(date_text AS TIMESTAMP), received_at) AS paid_at,
           try_cast(sum_text AS DECIMAL(38, 2)) AS paid
    FROM uploads WHERE row_type = 'PAYMENT'
),
judged AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN rental_id IS NULL OR sum_text IS NULL OR is_dated AND date_text IS NULL
                     THEN 'missing'
                WHEN paid_at IS NULL
                     OR NOT regexp_full_match(date_text,
                            '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                     OR NOT regexp_full_match(sum_text, '-?[0-9]+(\.[0-9]+)?')
                     OR paid IS NULL OR abs(paid) >= 100000000 THEN 'bad_value'
                WHEN rental_id NOT IN (SELECT rental_id FROM rentals) THEN 'orphan'
                ELSE 'accepted' END AS status
    FROM texts
)
SELECT import_id, rental_id, status,
       CASE WHEN status = 'accepted' THEN paid_at END AS payment_date,
       (CASE WHEN status = 'accepted' THEN paid END)::DECIMAL(10, 2) AS amount
FROM judged
