-- The customer, dates and printed total of every billed rental.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
)
SELECT rental_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
       phone_number AS customer_phone, start_date, return_date,
       amount::VARCHAR || '€' AS total_amount
FROM bills JOIN renters USING (customer_id)
