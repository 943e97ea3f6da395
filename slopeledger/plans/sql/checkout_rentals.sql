-- The status, line count and bill of every checkout.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
checkouts AS (SELECT * FROM feed WHERE row_type = 'RENTAL'),
baskets AS (
    SELECT rental_id, count(*) AS lines, sum(quantity * price_per_day) AS rate,
           count(equipment_id) < count(*) OR count(quantity) < count(*) AS has_null,
           count(DISTINCT equipment_id) < count(*) AS has_repeat,
           count(category) < count(*) AS has_unknown,
           min(quantity) < 0 OR max(quantity) > 4294967295 AS has_outlier,
           bool_or(quantity > stock) AS has_oversell
    FROM feed LEFT JOIN equipment USING (equipment_id)
    WHERE row_type = 'LINE' GROUP BY rental_id
),
judged AS (
    SELECT feed_id, rental_id, coalesce(lines, 0) AS line_count,
           rate * (return_date - start_date) AS bill,
           CASE WHEN rental_id IS NULL OR customer_id IS NULL OR employee_id IS NULL
                     OR start_date IS NULL OR return_date IS NULL OR has_null THEN 'missing'
                WHEN rental_id IN (SELECT rental_id FROM rentals) OR has_repeat
                     OR feed_id > min(feed_id) OVER (PARTITION BY rental_id) THEN 'duplicate'
                WHEN customer_id NOT IN (SELECT customer_id FROM renters) OR has_unknown
                     OR employee_id NOT IN (SELECT employee_id FROM employees) THEN 'orphan'
                WHEN has_outlier OR abs(bill) >= 100000000 THEN 'range'
                WHEN has_oversell THEN 'oversold'
                ELSE 'accepted' END AS status
    FROM checkouts LEFT JOIN baskets USING (rental_id)
)
SELECT feed_id, rental_id, status, line_count,
       (CASE WHEN status = 'accepted' THEN bill END)::DECIMAL(10, 2) AS amount
FROM judged
