-- How often skis and snowboards go out with boots, a helmet and goggles.
WITH kits AS (
    SELECT rental_id, list(DISTINCT category) AS kit
    FROM rental_lines JOIN equipment USING (equipment_id) WHERE quantity > 0 GROUP BY rental_id
),
mains(main_category, boots) AS (VALUES ('SKIS', 'SKI BOOTS'), ('SNOWBOARD', 'SNOWBOARD BOOTS'))
SELECT store_id, main_category, count(*) AS rental_count,
       avg(list_contains(kit, boots)::INTEGER) AS boots_rate,
       avg(list_contains(kit, 'HELMET')::INTEGER) AS helmet_rate,
       avg(list_contains(kit, 'GOGGLES')::INTEGER) AS goggles_rate,
       avg(list_has_all(kit, [boots, 'HELMET', 'GOGGLES'])::INTEGER) AS full_kit_rate
FROM kits JOIN mains ON list_contains(kit, main_category)
JOIN rentals USING (rental_id) JOIN employees USING (employee_id)
WHERE store_id IS NOT NULL GROUP BY ALL
