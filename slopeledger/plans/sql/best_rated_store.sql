-- The store with the best mean rating.
SELECT store_id, store_name, avg(rating)::DECIMAL(24, 12)::DECIMAL(14, 4) AS average_rating
FROM ratings JOIN employees USING (employee_id) JOIN shops USING (store_id)
GROUP BY store_id, store_name
ORDER BY average_rating DESC NULLS LAST, store_id LIMIT 1
