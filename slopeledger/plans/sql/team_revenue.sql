-- The revenue of each employee and of everyone below them.
WITH RECURSIVE bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
own AS (SELECT employee_id AS member, sum(amount) AS revenue FROM bills GROUP BY ALL),
teams(employee_id, member) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT t.employee_id, e.employee_id FROM teams t JOIN employees e ON e.manager_id = t.member
)
SELECT employee_id,
       coalesce(sum(revenue) FILTER (member = employee_id), 0)::DECIMAL(20, 2) AS own_revenue,
       count(*) AS team_size, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS team_revenue
FROM teams LEFT JOIN own USING (member) GROUP BY employee_id
