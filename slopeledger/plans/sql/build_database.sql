-- The row count and control total of each of the nine built tables.
WITH bills AS (
    SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
           sum(l.quantity * e.price_per_day) * (r.return_date - r.start_date) AS amount
    FROM rentals r
    JOIN rental_lines l USING (rental_id)
    JOIN equipment e USING (equipment_id)
    GROUP BY r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date
),
stock AS (
    SELECT stock
           - (SELECT coalesce(sum(quantity), 0) FROM rental_lines l
              WHERE l.equipment_id = e.equipment_id)
           + (SELECT coalesce(sum(quantity), 0)
               FROM rental_lines l JOIN rental_log USING (rental_id)
              WHERE l.equipment_id = e.equipment_id AND event_type = 'RETURN') AS units
    FROM equipment e
),
events AS (
    SELECT rental_id FROM rental_log
    UNION ALL SELECT rental_id FROM rentals
    UNION ALL SELECT rental_id
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
)
SELECT 'shops' AS table_name, count(*) AS row_count, NULL::DECIMAL(24, 2) AS control_total
FROM shops
UNION ALL SELECT 'employees', count(*), NULL FROM employees
UNION ALL SELECT 'renters', count(*), NULL FROM renters
UNION ALL SELECT 'equipment', count(*), coalesce(sum(units), 0)::DECIMAL(24, 2) FROM stock
UNION ALL SELECT 'rentals', count(*), NULL FROM rentals
UNION ALL SELECT 'rental_lines', count(*), coalesce(sum(quantity), 0)::DECIMAL(24, 2)
FROM rental_lines
UNION ALL SELECT 'ratings', count(*), NULL FROM ratings
UNION ALL SELECT 'rental_log', count(*), NULL FROM events
UNION ALL SELECT 'payments', count(*), coalesce(sum(amount), 0)::DECIMAL(24, 2) FROM bills
