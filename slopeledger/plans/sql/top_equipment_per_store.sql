-- The three most rented items per store and category.
WITH items AS (
    SELECT store_id, category, equipment_id, sum(quantity)::BIGINT AS units
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    JOIN employees USING (employee_id)
    WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT store_id, category,
       (row_number() OVER (shelf ORDER BY units DESC, equipment_id))::INTEGER AS place,
       equipment_id, units, units / nullif(sum(units) OVER shelf, 0) AS category_share
FROM items WINDOW shelf AS (PARTITION BY store_id, category)
QUALIFY place <= 3
