-- Every invoice with its header and lines.
WITH lines AS (
    SELECT *, (quantity * price_per_day * (return_date - start_date))::DECIMAL(20, 2) AS total_price
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
)
SELECT rental_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
       phone_number AS customer_phone, start_date, return_date,
       sum(total_price)::VARCHAR || '€' AS total_amount,
       list(struct_pack(equipment_id, category, brand, size, quantity, price_per_day, total_price)
            ORDER BY equipment_id) AS invoice_lines
FROM lines JOIN renters USING (customer_id)
GROUP BY ALL
