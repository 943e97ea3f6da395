-- One payment per rental whose bill fits.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
numbered AS (SELECT *, row_number() OVER (ORDER BY rental_id) AS payment_id FROM bills)
SELECT rental_id, payment_id, start_date::TIMESTAMP AS payment_date,
       amount::DECIMAL(10, 2) AS amount
FROM numbered WHERE abs(amount) < 100000000
