-- The revenue of both seasons and its change in percent.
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
)
SELECT *, ((season_2_revenue - season_1_revenue) * 100 / nullif(season_1_revenue, 0))
          ::DECIMAL(30, 10)::DECIMAL(20, 2) AS percentage_increase
FROM revenue
