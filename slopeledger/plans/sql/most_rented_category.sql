-- The category with the most units rented.
SELECT category, sum(quantity)::BIGINT AS total_rented
FROM rental_lines JOIN equipment USING (equipment_id)
GROUP BY category ORDER BY total_rented DESC, category LIMIT 1
