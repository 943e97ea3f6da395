-- Each rental's bill before and after the tills' new lines.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
feed AS (SELECT DISTINCT * FROM desk_feed),
new_lines AS (
    SELECT feed_id, rental_id, equipment_id, quantity
    FROM feed ANTI JOIN rental_lines USING (rental_id, equipment_id)
    WHERE row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
      AND quantity BETWEEN 0 AND 4294967295
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id, equipment_id)
),
prices AS (
    SELECT equipment_id, coalesce(arg_max(new_price, change_id), price_per_day) AS price
    FROM equipment
    LEFT JOIN (FROM change_requests WHERE change_type = 'SET_PRICE' AND new_price IS NOT NULL)
        USING (equipment_id)
    GROUP BY equipment_id, price_per_day
),
new_bills AS (
    SELECT rental_id, sum(quantity * price * (return_date - start_date)) AS amount
    FROM (FROM rental_lines UNION ALL BY NAME FROM new_lines)
    JOIN prices USING (equipment_id) JOIN rentals USING (rental_id)
    GROUP BY rental_id HAVING count(feed_id) > 0
)
SELECT rental_id, if(abs(b.amount) < 100000000, b.amount, NULL)::DECIMAL(10, 2) AS old_amount,
       if(abs(n.amount) < 100000000, n.amount, old_amount)::DECIMAL(10, 2) AS amount,
       coalesce(abs(n.amount) < 100000000, false) AS rebilled,
       greatest(abs(b.amount), abs(n.amount)) >= 100000000 AS refused
FROM bills b FULL JOIN new_bills n USING (rental_id)
