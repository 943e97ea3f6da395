-- What becomes of each customer, item, employee and store that is to be deleted.
WITH targets(table_name, target_id) AS (
    SELECT 'renters', customer_id FROM change_requests WHERE change_type = 'DELETE_CUSTOMER'
    UNION
    SELECT 'equipment', equipment_id FROM change_requests WHERE change_type = 'DELETE_EQUIPMENT'
    UNION
    SELECT 'employees', employee_id FROM change_requests WHERE change_type = 'DELETE_EMPLOYEE'
    UNION
    SELECT 'shops', store_id FROM change_requests WHERE change_type = 'DELETE_STORE'
),
present(table_name, target_id) AS (
    SELECT 'renters', customer_id FROM renters
    UNION ALL SELECT 'equipment', equipment_id FROM equipment
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'shops', store_id FROM shops
),
uses(table_name, target_id) AS (
    SELECT 'renters', customer_id FROM rentals
    UNION ALL SELECT 'equipment', equipment_id FROM rental_lines
    UNION ALL SELECT 'employees', employee_id FROM rentals
    UNION ALL SELECT 'employees', employee_id FROM ratings
    UNION ALL SELECT 'shops', store_id FROM employees
    WHERE employee_id IN (SELECT employee_id FROM rentals UNION SELECT employee_id FROM ratings)
       OR NOT EXISTS (FROM targets WHERE table_name = 'employees' AND target_id = employee_id)
),
counted AS (
    SELECT table_name, target_id, count(u.target_id) AS users
    FROM present LEFT JOIN uses u USING (table_name, target_id) GROUP BY ALL
)
SELECT table_name, target_id,
       CASE WHEN users IS NULL THEN 'not_found' WHEN users > 0 THEN 'blocked' ELSE 'deleted' END
           AS status,
       coalesce(users, 0) AS blocking_rows
FROM targets LEFT JOIN counted USING (table_name, target_id)
WHERE target_id IS NOT NULL
