-- The orphans among the stored and the incoming rows together.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
uploads AS (SELECT DISTINCT * FROM import_rows),
all_rentals AS (FROM rentals UNION ALL BY NAME FROM feed WHERE row_type = 'RENTAL'),
all_lines AS (FROM rental_lines UNION ALL BY NAME FROM feed WHERE row_type = 'LINE'),
all_events AS (FROM rental_log UNION ALL BY NAME FROM feed WHERE row_type = 'RETURN'),
all_equipment AS (FROM equipment UNION ALL BY NAME FROM uploads WHERE row_type = 'EQUIPMENT'),
all_ratings AS (FROM ratings UNION ALL BY NAME FROM uploads WHERE row_type = 'RATING'),
wanted(table_name, column_name, missing_id) AS (
    SELECT 'employees', 'store_id', store_id FROM employees
    UNION ALL SELECT 'rentals', 'customer_id', customer_id FROM all_rentals
    UNION ALL SELECT 'rentals', 'employee_id', employee_id FROM all_rentals
    UNION ALL SELECT 'rental_lines', 'rental_id', rental_id FROM all_lines
    UNION ALL SELECT 'rental_lines', 'equipment_id', equipment_id FROM all_lines
    UNION ALL SELECT 'ratings', 'rental_id', rental_id FROM all_ratings
    UNION ALL SELECT 'ratings', 'employee_id', employee_id FROM all_ratings
    UNION ALL SELECT 'rental_log', 'rental_id', rental_id FROM all_events
    UNION ALL SELECT 'payments', 'rental_id', rental_id FROM uploads WHERE row_type = 'PAYMENT'
),
present(column_name, missing_id) AS (
    SELECT 'store_id', store_id FROM shops
    UNION ALL SELECT 'customer_id', customer_id FROM renters
    UNION ALL SELECT 'employee_id', employee_id FROM employees
    UNION ALL SELECT 'equipment_id', equipment_id FROM all_equipment
    UNION ALL SELECT 'rental_id', rental_id FROM all_rentals
)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows
FROM wanted ANTI JOIN present USING (column_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
