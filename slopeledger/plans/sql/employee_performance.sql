-- Each store employee's rentals, revenue, ratings and rank.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
staff AS (
    SELECT employee_id, store_id,
           (SELECT count(*) FROM rentals WHERE employee_id = e.employee_id) AS rental_count,
           (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM bills
            WHERE employee_id = e.employee_id) AS revenue,
           (SELECT count(rating) FROM ratings WHERE employee_id = e.employee_id) AS rating_count,
           (SELECT avg(rating) FROM ratings WHERE employee_id = e.employee_id) AS average_rating
    FROM employees e WHERE store_id IS NOT NULL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY store_id), 0) AS revenue_share,
       rank() OVER (PARTITION BY store_id ORDER BY revenue DESC) AS store_rank
FROM staff
