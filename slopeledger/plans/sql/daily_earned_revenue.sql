-- What each store earned on each day and in the seven days up to it.
WITH line_days AS (
    SELECT store_id, rental_id, quantity * price_per_day AS rate,
           unnest(range(start_date, return_date, INTERVAL 1 DAY))::DATE AS day
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    JOIN employees USING (employee_id)
    WHERE store_id IS NOT NULL AND return_date > start_date
),
calendar AS (
    SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM line_days GROUP BY store_id
),
daily AS (
    SELECT store_id, day, count(DISTINCT rental_id) AS open_rentals,
           coalesce(sum(rate), 0)::DECIMAL(20, 2) AS earned
    FROM calendar LEFT JOIN line_days USING (store_id, day) GROUP BY ALL
)
SELECT *, (sum(earned) OVER (PARTITION BY store_id ORDER BY day ROWS 6 PRECEDING))::DECIMAL(20, 2)
              AS earned_7_days
FROM daily
