-- The final status of each rental that the feed adds.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_rentals AS (
    SELECT feed_id, rental_id, customer_id, start_date, return_date, employee_id
    FROM feed ANTI JOIN rentals USING (rental_id)
    WHERE row_type = 'RENTAL' AND rental_id IS NOT NULL AND customer_id IS NOT NULL
      AND employee_id IS NOT NULL AND start_date IS NOT NULL AND return_date IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id)
),
tracked AS (
    SELECT rental_id, customer_id, return_date,
           (SELECT min(time_stamp) FROM feed
            WHERE row_type = 'RETURN' AND rental_id = n.rental_id) AS returned_at,
           (SELECT max(received_at)::DATE FROM feed) AS today
    FROM new_rentals n
)
SELECT rental_id, customer_id, return_date, returned_at,
       CASE WHEN returned_at IS NOT NULL THEN 'RETURNED' WHEN return_date < today THEN 'OVERDUE'
            ELSE 'OUT' END AS status,
       (CASE status WHEN 'RETURNED' THEN returned_at::DATE WHEN 'OVERDUE' THEN today END
        - return_date)::INTEGER AS days_late
FROM tracked
