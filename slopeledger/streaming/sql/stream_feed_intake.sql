-- The rows that each upload sends to each destination.
SELECT batch_no,
       CASE WHEN row_type = 'RENTAL' AND rental_id IS NOT NULL AND customer_id IS NOT NULL
                 AND employee_id IS NOT NULL AND start_date IS NOT NULL AND return_date IS NOT NULL
                 THEN 'rentals'
            WHEN row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
                 AND quantity BETWEEN 0 AND 4294967295 THEN 'rental_lines'
            WHEN row_type = 'RETURN' AND time_stamp IS NOT NULL THEN 'rental_log'
            ELSE 'quarantine' END AS destination,
       count(DISTINCT feed_id) AS row_count, min(feed_id) AS first_feed_id,
       max(feed_id) AS last_feed_id
FROM desk_feed GROUP BY ALL
