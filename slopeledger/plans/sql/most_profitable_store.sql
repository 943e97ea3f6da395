-- The store with the highest profit over two seasons.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
)
SELECT store_id, store_name,
       (sum(amount) - 2 * any_value(store_maintenance_costs))::DECIMAL(20, 2) AS total_revenue
FROM bills JOIN employees USING (employee_id) JOIN shops USING (store_id)
GROUP BY store_id, store_name
ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 1
