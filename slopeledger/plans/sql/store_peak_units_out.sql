-- The most units per store and category that were out on one day.
WITH first_returns AS (
    SELECT rental_id, min(time_stamp) AS returned_at
    FROM rental_log WHERE event_type = 'RETURN' GROUP BY rental_id
),
spells AS (
    SELECT store_id, category, start_date, returned_at::DATE AS back, sum(quantity) AS quantity
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    JOIN employees USING (employee_id) LEFT JOIN first_returns USING (rental_id)
    GROUP BY ALL
),
loads AS (
    SELECT store_id, category, sum(quantity)::BIGINT AS peak_units, day AS peak_day
    FROM (SELECT DISTINCT store_id, category, start_date AS day FROM spells)
    JOIN spells USING (store_id, category)
    WHERE start_date <= day AND (back IS NULL OR day < back) GROUP BY ALL
)
SELECT * FROM loads WHERE peak_units > 0
QUALIFY row_number() OVER (PARTITION BY store_id, category ORDER BY peak_units DESC, peak_day) = 1
