-- Each item's stock at the end of every day on which it moved.
WITH moves AS (
    SELECT equipment_id, start_date AS day, -quantity AS units
    FROM rental_lines JOIN rentals USING (rental_id)
    UNION ALL
    SELECT equipment_id, time_stamp::DATE, quantity
    FROM rental_lines JOIN rentals USING (rental_id) JOIN rental_log USING (rental_id)
    WHERE event_type = 'RETURN'
),
timeline AS (
    SELECT equipment_id, day, sum(units)::BIGINT AS net_change,
           (stock + sum(sum(units)) OVER (PARTITION BY equipment_id ORDER BY day))::BIGINT AS level
    FROM moves JOIN equipment USING (equipment_id)
    GROUP BY equipment_id, stock, day
)
SELECT equipment_id, day, net_change, level AS stock FROM timeline
