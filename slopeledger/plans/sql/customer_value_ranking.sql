-- All billed customers by spending.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
spending AS (
    SELECT customer_id, count(*) AS billed_rentals, sum(amount)::DECIMAL(20, 2) AS spend,
           max(start_date) AS last_start
    FROM bills GROUP BY customer_id
)
SELECT *, row_number() OVER best_first AS spend_rank,
       ((spend_rank - 1) * 10 // count(*) OVER () + 1)::INTEGER AS decile,
       (sum(spend) OVER best_first)::DECIMAL(24, 2) AS running_spend
FROM spending WINDOW best_first AS (ORDER BY spend DESC, customer_id)
