-- The final payment of each rental that the feed adds a line to.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_rentals AS (
    SELECT feed_id, rental_id, customer_id, start_date, return_date, employee_id
    FROM feed ANTI JOIN rentals USING (rental_id)
    WHERE row_type = 'RENTAL' AND rental_id IS NOT NULL AND customer_id IS NOT NULL
      AND employee_id IS NOT NULL AND start_date IS NOT NULL AND return_date IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id)
),
new_lines AS (
    SELECT feed_id, rental_id, equipment_id, quantity
    FROM feed ANTI JOIN rental_lines USING (rental_id, equipment_id)
    WHERE row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
      AND quantity BETWEEN 0 AND 4294967295
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id, equipment_id)
),
billed AS (
    SELECT rental_id, start_date::TIMESTAMP AS payment_date, count(*) AS line_count,
           sum(quantity * price_per_day * (return_date - start_date)) AS bill
    FROM (FROM rental_lines UNION ALL BY NAME FROM new_lines) l
    JOIN (FROM rentals UNION ALL BY NAME FROM new_rentals) USING (rental_id)
    JOIN equipment USING (equipment_id)
    GROUP BY rental_id, start_date HAVING count(l.feed_id) > 0
)
SELECT rental_id, payment_date, line_count, bill::DECIMAL(10, 2) AS amount
FROM billed WHERE abs(bill) < 100000000
