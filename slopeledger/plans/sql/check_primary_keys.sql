-- The incoming rows whose key is stored or repeated. A one-column key gets 0 as its second part.
WITH arriving(row_type, row_id, part_1, part_2) AS (
    SELECT row_type, feed_id, rental_id, 0 FROM desk_feed WHERE row_type = 'RENTAL'
    UNION SELECT row_type, feed_id, rental_id, equipment_id FROM desk_feed WHERE row_type = 'LINE'
    UNION SELECT row_type, import_id, equipment_id, 0 FROM import_rows WHERE row_type = 'EQUIPMENT'
    UNION SELECT row_type, import_id, rental_id, employee_id FROM import_rows
    WHERE row_type = 'RATING'
),
kept(row_type, part_1, part_2) AS (
    SELECT 'RENTAL', rental_id, 0 FROM rentals
    UNION ALL SELECT 'LINE', rental_id, equipment_id FROM rental_lines
    UNION ALL SELECT 'EQUIPMENT', equipment_id, 0 FROM equipment
    UNION ALL SELECT 'RATING', rental_id, employee_id FROM ratings
)
SELECT row_type, row_id, count(*) OVER (PARTITION BY row_type, part_1, part_2) AS incoming_rows,
       kept.row_type IS NOT NULL AS already_stored
FROM arriving LEFT JOIN kept USING (row_type, part_1, part_2)
WHERE part_1 IS NOT NULL AND part_2 IS NOT NULL
QUALIFY already_stored OR incoming_rows > 1
