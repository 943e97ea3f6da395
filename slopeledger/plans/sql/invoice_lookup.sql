-- The invoice of the first rental that has a line.
WITH lines AS (
    SELECT *, (quantity * price_per_day * (return_date - start_date))::DECIMAL(20, 2) AS total_price
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    WHERE rental_id = (SELECT min(rental_id) FROM rental_lines)
)
SELECT rental_id, equipment_id, first_name || ' ' || last_name AS customer_name,
       (sum(total_price) OVER ())::VARCHAR || '€' AS total_amount, category, quantity, total_price
FROM lines JOIN renters USING (customer_id)
