-- Each size's share of its category's stock and demand.
WITH items AS (
    SELECT category, coalesce(nullif(upper(replace(size, ' ', '')), ''), 'UNKNOWN') AS size_label,
           stock,
           (SELECT sum(quantity) FROM rental_lines WHERE equipment_id = e.equipment_id) AS units
    FROM equipment e
),
sizes AS (
    SELECT category, size_label, count(*) AS item_count,
           coalesce(sum(stock), 0)::BIGINT AS stock_units,
           coalesce(sum(units), 0)::BIGINT AS units_rented
    FROM items GROUP BY ALL
)
SELECT *, stock_units / nullif(sum(stock_units) OVER (PARTITION BY category), 0) AS stock_share,
       units_rented / nullif(sum(units_rented) OVER (PARTITION BY category), 0) AS demand_share
FROM sizes
