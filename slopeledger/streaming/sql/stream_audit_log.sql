-- The events that the whole feed logs.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_rentals AS (
    SELECT feed_id, rental_id, customer_id, start_date, return_date, employee_id
    FROM feed ANTI JOIN rentals USING (rental_id)
    WHERE row_type = 'RENTAL' AND rental_id IS NOT NULL AND customer_id IS NOT NULL
      AND employee_id IS NOT NULL AND start_date IS NOT NULL AND return_date IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id)
),
new_lines AS (
    SELECT feed_id, rental_id, equipment_id, quantity
    FROM feed ANTI JOIN rental_lines USING (rental_id, equipment_id)
    WHERE row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
      AND quantity BETWEEN 0 AND 4294967295
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id, equipment_id)
),
existing AS (SELECT rental_id, start_date FROM (FROM rentals UNION ALL BY NAME FROM new_rentals))
SELECT feed_id, rental_id, 'RENTAL' AS event_type, start_date::TIMESTAMP AS time_stamp
FROM new_rentals
UNION ALL
SELECT feed_id, rental_id, 'PAYMENT', start_date::TIMESTAMP
FROM new_lines JOIN existing USING (rental_id)
UNION ALL
SELECT feed_id, rental_id, 'RETURN', time_stamp
FROM feed
WHERE row_type = 'RETURN' AND time_stamp IS NOT NULL
  AND (rental_id IS NULL OR rental_id IN (SELECT rental_id FROM existing))
