-- Each customer's rentals in date order.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
)
SELECT r.customer_id,
       row_number() OVER (PARTITION BY r.customer_id ORDER BY r.start_date, rental_id) AS rental_no,
       rental_id, r.start_date, r.return_date, amount::DECIMAL(20, 2) AS amount
FROM rentals r LEFT JOIN bills USING (rental_id)
