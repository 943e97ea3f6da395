-- Each rental's bill and extra payments, and its value after prices and lines have changed.
WITH prices AS (
    SELECT equipment_id, arg_max(new_price, change_id) AS new_price
    FROM change_requests WHERE change_type = 'SET_PRICE' AND new_price IS NOT NULL GROUP BY 1
),
deleted AS (
    SELECT DISTINCT rental_id, equipment_id, true AS gone
    FROM change_requests WHERE change_type = 'DELETE_LINE'
),
valued AS (
    SELECT rental_id, sum(quantity * price_per_day * (return_date - start_date)) AS charged,
           CASE WHEN abs(charged) < 100000000 THEN charged END AS bill,
           sum(quantity * coalesce(new_price, price_per_day) * (return_date - start_date))
               FILTER (gone IS NULL) AS worth
    FROM rentals JOIN rental_lines USING (rental_id) JOIN equipment USING (equipment_id)
    LEFT JOIN prices USING (equipment_id) LEFT JOIN deleted USING (rental_id, equipment_id)
    GROUP BY rental_id
),
uploads AS (
    SELECT DISTINCT import_id, rental_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows WHERE row_type = 'PAYMENT'
),
texts AS (
    SELECT rental_id, doc ->> 'amount' AS sum_text, try_cast(sum_text AS DECIMAL(10, 2)) AS taken,
           doc ->> 'payment_date' AS date_text, json_exists(doc, '$.payment_date') AS is_dated
    FROM uploads
),
extras AS (
    SELECT rental_id, count(taken) AS payments, sum(taken) AS taken FROM texts
    WHERE regexp_full_match(sum_text, '-?[0-9]+(\.[0-9]+)?')
      AND (NOT is_dated OR try_cast(date_text AS TIMESTAMP) IS NOT NULL
           AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?'))
    GROUP BY rental_id
)
SELECT rental_id, bill::DECIMAL(10, 2) AS billed, coalesce(payments, 0) AS extra_payments,
       (coalesce(bill, 0) + coalesce(taken, 0))::DECIMAL(20, 2) AS paid,
       worth::DECIMAL(30, 2) AS current_value,
       CASE WHEN customer_id IN (SELECT customer_id FROM renters) THEN bill::VARCHAR || '€' END
           AS total_amount
FROM rentals LEFT JOIN valued USING (rental_id) LEFT JOIN extras USING (rental_id)
