-- How many of each store's first-season customers came back.
WITH visits AS (FROM rentals JOIN employees USING (employee_id) WHERE store_id IS NOT NULL),
homes AS (
    SELECT customer_id, store_id FROM visits WHERE start_date BETWEEN '2022-12-01' AND '2023-05-31'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date, rental_id) = 1
),
later AS (
    SELECT customer_id, list(DISTINCT store_id) AS stores
    FROM visits WHERE start_date BETWEEN '2023-12-01' AND '2024-05-31' GROUP BY customer_id
)
SELECT store_id, count(*) AS customers, count(stores) AS retained,
       count(*) FILTER (list_contains(stores, store_id)) AS retained_here,
       retained / customers AS retention_rate
FROM homes LEFT JOIN later USING (customer_id) GROUP BY store_id
