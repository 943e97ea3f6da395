-- The sound checkouts, with the ids that they get and what is stored for them.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
heads AS (
    SELECT * FROM feed ANTI JOIN rentals USING (rental_id)
    WHERE row_type = 'RENTAL' AND rental_id IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id)
),
baskets AS (
    SELECT rental_id, count(*) AS lines, sum(quantity * price_per_day) AS rate,
           count(DISTINCT equipment_id) = count(*) AND count(category) = count(*)
           AND count(*) FILTER (quantity BETWEEN 0 AND least(stock, 4294967295)) = count(*) AS sound
    FROM feed LEFT JOIN equipment USING (equipment_id)
    WHERE row_type = 'LINE' GROUP BY rental_id
),
returned AS (
    SELECT rental_id, count(time_stamp) AS times FROM feed WHERE row_type = 'RETURN' GROUP BY 1
),
used AS (
    SELECT rental_id FROM rentals
    UNION ALL SELECT rental_id FROM rental_lines
    UNION ALL SELECT rental_id FROM rental_log
)
SELECT rental_id AS till_rental_id,
       (SELECT coalesce(max(rental_id), 0) FROM used) + row_number() OVER (ORDER BY feed_id)
           AS rental_id,
       coalesce(lines, 0) AS line_count,
       (rate * (return_date - start_date))::VARCHAR || '€' AS total_amount,
       1 + coalesce(lines, 0) + coalesce(times, 0) AS log_rows
FROM heads SEMI JOIN renters USING (customer_id) SEMI JOIN employees USING (employee_id)
LEFT JOIN baskets USING (rental_id) LEFT JOIN returned USING (rental_id)
WHERE start_date IS NOT NULL AND return_date IS NOT NULL
  AND (lines IS NULL OR sound AND abs(rate * (return_date - start_date)) < 100000000)
