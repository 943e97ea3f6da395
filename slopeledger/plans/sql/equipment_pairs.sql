-- The pairs of items that share at least three rentals.
WITH members AS (
    SELECT rental_id, equipment_id, count(*) OVER (PARTITION BY equipment_id) AS baskets
    FROM rental_lines WHERE quantity > 0
)
SELECT a.equipment_id AS equipment_a, b.equipment_id AS equipment_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT rental_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b USING (rental_id)
WHERE a.equipment_id < b.equipment_id
GROUP BY a.equipment_id, b.equipment_id, a.baskets, b.baskets HAVING count(*) >= 3
