-- Each store's checkouts and returns per day after the whole feed.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_rentals AS (
    SELECT feed_id, rental_id, customer_id, start_date, return_date, employee_id
    FROM feed ANTI JOIN rentals USING (rental_id)
    WHERE row_type = 'RENTAL' AND rental_id IS NOT NULL AND customer_id IS NOT NULL
      AND employee_id IS NOT NULL AND start_date IS NOT NULL AND return_date IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id)
),
existing AS (SELECT rental_id, employee_id FROM (FROM rentals UNION ALL BY NAME FROM new_rentals)),
events AS (
    SELECT employee_id, start_date AS day, true AS is_checkout FROM new_rentals
    UNION ALL
    SELECT e.employee_id, time_stamp::DATE, false
    FROM feed JOIN existing e USING (rental_id) WHERE row_type = 'RETURN' AND time_stamp IS NOT NULL
)
SELECT store_id, day, count(*) FILTER (is_checkout) AS checkouts,
       count(*) FILTER (NOT is_checkout) AS return_count
FROM events JOIN employees USING (employee_id) WHERE store_id IS NOT NULL GROUP BY ALL
