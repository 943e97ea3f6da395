-- Every store's figures in each season.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
seasons(season, first_day, last_day) AS (
    VALUES (2022, DATE '2022-12-01', DATE '2023-05-31'),
           (2023, DATE '2023-12-01', DATE '2024-05-31')
),
dated AS (FROM rentals JOIN seasons ON start_date BETWEEN first_day AND last_day),
trade AS (
    SELECT store_id, season, count(*) AS rentals, count(DISTINCT d.customer_id) AS people,
           sum(amount) AS takings
    FROM dated d JOIN employees USING (employee_id) LEFT JOIN bills USING (rental_id) GROUP BY ALL
),
scores AS (
    SELECT store_id, season, avg(rating) AS average_rating
    FROM ratings JOIN employees USING (employee_id) JOIN dated USING (rental_id) GROUP BY ALL
),
cards AS (
    SELECT store_id, season, coalesce(rentals, 0) AS rental_count, coalesce(people, 0) AS customers,
           coalesce(takings, 0)::DECIMAL(20, 2) AS revenue,
           (revenue - store_maintenance_costs)::DECIMAL(20, 2) AS profit, average_rating
    FROM (SELECT *, unnest([2022, 2023]) AS season FROM shops)
    LEFT JOIN trade USING (store_id, season) LEFT JOIN scores USING (store_id, season)
)
SELECT *, CASE WHEN profit IS NOT NULL THEN
              1 + (SELECT count(*) FROM cards o WHERE o.season = c.season AND o.profit > c.profit)
          END AS profit_rank
FROM cards c
