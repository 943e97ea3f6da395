-- Whether each rental is back, and how late.
WITH first_returns AS (
    SELECT rental_id, min(time_stamp) AS returned_at
    FROM rental_log WHERE event_type = 'RETURN' GROUP BY rental_id
)
SELECT rental_id, return_date, returned_at, if(returned_at IS NULL, 'OUT', 'RETURNED') AS status,
       (returned_at::DATE - return_date)::INTEGER AS days_late
FROM rentals LEFT JOIN first_returns USING (rental_id)
