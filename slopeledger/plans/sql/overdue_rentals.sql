-- The rentals that were overdue on the last day of the second season.
SELECT rental_id, customer_id, email, phone_number,
       (DATE '2024-05-31' - return_date)::INTEGER AS days_overdue,
       sum(quantity)::BIGINT AS units_out
FROM rentals
ANTI JOIN (FROM rental_log WHERE event_type = 'RETURN' AND time_stamp < '2024-06-01')
    USING (rental_id)
JOIN rental_lines USING (rental_id) LEFT JOIN renters USING (customer_id)
WHERE greatest(start_date, return_date) < '2024-05-31' GROUP BY ALL
