-- The hand-kept log, and the events that rentals and lines add to it.
WITH added AS (
    SELECT rental_id, start_date, 'RENTAL' AS event_type FROM rentals
    UNION ALL
    SELECT rental_id, start_date, 'PAYMENT' FROM rental_lines JOIN rentals USING (rental_id)
)
SELECT log_id, time_stamp, rental_id, event_type FROM rental_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM rental_log)
           + row_number() OVER (ORDER BY rental_id, event_type DESC),
       start_date::TIMESTAMP, rental_id, event_type
FROM added
