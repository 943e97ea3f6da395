-- The rentals whose bill at the prices of its time differs from that at current prices.
WITH changes AS (
    SELECT equipment_id, requested_at, arg_max(new_price, change_id) AS new_price
    FROM change_requests WHERE change_type = 'SET_PRICE' AND new_price IS NOT NULL GROUP BY ALL
),
latest AS (SELECT equipment_id, arg_max(new_price, requested_at) AS price
    FROM changes GROUP BY ALL),
lines AS (
    SELECT rental_id, equipment_id, price_per_day,
           quantity * (return_date - start_date) AS unit_days,
           max(entered_at) OVER (PARTITION BY rental_id) AS billed_at
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
),
totals AS (
    SELECT rental_id, billed_at,
           sum(unit_days * coalesce(c.new_price, price_per_day))::DECIMAL(20, 2) AS paid,
           sum(unit_days * coalesce(n.price, price_per_day))::DECIMAL(20, 2) AS invoiced
    FROM lines l
    ASOF LEFT JOIN changes c ON l.equipment_id = c.equipment_id AND l.billed_at >= c.requested_at
    LEFT JOIN latest n ON l.equipment_id = n.equipment_id
    GROUP BY ALL
)
SELECT *, (invoiced - paid)::DECIMAL(20, 2) AS difference FROM totals WHERE invoiced <> paid
