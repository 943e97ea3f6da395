-- Every line with its item and its price for the agreed days.
SELECT rental_id, equipment_id, category, brand, size, quantity, price_per_day,
       (quantity * price_per_day * (return_date - start_date))::DECIMAL(20, 2) AS total_price
FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
