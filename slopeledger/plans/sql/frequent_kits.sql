-- The frequent sets of products, grown by one product at a time.
WITH RECURSIVE members AS (
    SELECT DISTINCT rental_id, category || '/' || brand AS product
    FROM rental_lines JOIN equipment USING (equipment_id) WHERE quantity > 0
),
total AS (SELECT count(DISTINCT rental_id) AS n FROM members),
kits AS (
    SELECT rental_id, product AS kit, product AS last_product, 1 AS kit_size FROM members
    UNION ALL
    SELECT rental_id, kit || '+' || product, product, kit_size + 1
    FROM kits JOIN members USING (rental_id) WHERE product > last_product
    QUALIFY count(*) OVER (PARTITION BY kit, product) * 200 >= (SELECT greatest(n, 400) FROM total)
)
SELECT kit, kit_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM kits WHERE kit_size > 1 GROUP BY kit, kit_size
