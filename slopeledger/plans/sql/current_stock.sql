-- Every item's stock after all lines and returns.
WITH taken AS (SELECT equipment_id, sum(quantity) AS units FROM rental_lines GROUP BY ALL),
returned AS (
    SELECT equipment_id, sum(quantity) AS units
    FROM rental_lines JOIN rental_log USING (rental_id) WHERE event_type = 'RETURN' GROUP BY ALL
)
SELECT equipment_id, e.stock AS opening_stock, coalesce(t.units, 0)::BIGINT AS units_out,
       coalesce(r.units, 0)::BIGINT AS units_back, e.stock - units_out + units_back AS stock
FROM equipment e LEFT JOIN taken t USING (equipment_id) LEFT JOIN returned r USING (equipment_id)
