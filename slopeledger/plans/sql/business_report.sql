-- The five business answers in one row.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
revenue AS (
    SELECT sum(if(start_date <= '2023-05-31', amount, 0))::DECIMAL(20, 2) AS season_1_revenue,
           sum(if(start_date >= '2023-12-01', amount, 0))::DECIMAL(20, 2) AS season_2_revenue
    FROM bills WHERE start_date BETWEEN '2022-12-01' AND '2024-05-31'
),
best_rated AS (
    SELECT store_id, store_name, avg(rating)::DECIMAL(24, 12)::DECIMAL(14, 4) AS average_rating
    FROM ratings JOIN employees USING (employee_id) JOIN shops USING (store_id)
    GROUP BY store_id, store_name
    ORDER BY average_rating DESC NULLS LAST, store_id LIMIT 1
),
most_rented AS (
    SELECT category, sum(quantity)::BIGINT AS total_rented
    FROM rental_lines JOIN equipment USING (equipment_id)
    GROUP BY category ORDER BY total_rented DESC, category LIMIT 1
),
averages AS (
    SELECT avg(return_date - start_date)::DECIMAL(24, 12)::DECIMAL(14, 4) AS avg_rental_duration,
           avg(amount)::DECIMAL(24, 11)::DECIMAL(14, 6) AS avg_payment_amount
    FROM bills
),
most_profitable AS (
    SELECT store_id, store_name,
           (sum(amount) - 2 * any_value(store_maintenance_costs))::DECIMAL(20, 2) AS total_revenue
    FROM bills JOIN employees USING (employee_id) JOIN shops USING (store_id)
    GROUP BY store_id, store_name
    ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 1
),
growth AS (
    SELECT *, ((season_2_revenue - season_1_revenue) * 100 / nullif(season_1_revenue, 0))
              ::DECIMAL(30, 10)::DECIMAL(20, 2) AS percentage_increase
    FROM revenue
)
SELECT b.store_id AS best_rated_store_id, average_rating, category AS top_category, total_rented,
       avg_rental_duration, avg_payment_amount, p.store_id AS most_profitable_store_id,
       total_revenue AS profit, percentage_increase
FROM averages POSITIONAL JOIN best_rated b POSITIONAL JOIN most_rented
POSITIONAL JOIN most_profitable p POSITIONAL JOIN growth
