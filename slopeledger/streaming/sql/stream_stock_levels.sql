-- Every item's stock after the whole feed.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_lines AS (
    SELECT feed_id, rental_id, equipment_id, quantity
    FROM feed ANTI JOIN rental_lines USING (rental_id, equipment_id)
    WHERE row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
      AND quantity BETWEEN 0 AND 4294967295
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id, equipment_id)
),
taken AS (SELECT equipment_id, sum(quantity) AS units FROM new_lines GROUP BY ALL),
returned AS (
    SELECT l.equipment_id, sum(l.quantity) AS units
    FROM (FROM rental_lines UNION ALL BY NAME FROM new_lines) l JOIN feed r USING (rental_id)
    WHERE r.row_type = 'RETURN' AND r.time_stamp IS NOT NULL
        AND coalesce(l.feed_id < r.feed_id, true)
    GROUP BY ALL
)
SELECT equipment_id, coalesce(t.units, 0)::BIGINT AS units_out,
       coalesce(r.units, 0)::BIGINT AS units_back, e.stock - units_out + units_back AS stock
FROM equipment e LEFT JOIN taken t USING (equipment_id) LEFT JOIN returned r USING (equipment_id)
