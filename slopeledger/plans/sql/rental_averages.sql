-- The mean duration and bill of billed rentals.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
)
SELECT avg(return_date - start_date)::DECIMAL(24, 12)::DECIMAL(14, 4) AS avg_rental_duration,
       avg(amount)::DECIMAL(24, 11)::DECIMAL(14, 6) AS avg_payment_amount
FROM bills
