-- Whether each requested delete is allowed.
WITH targets AS (
    SELECT DISTINCT change_type,
           CASE change_type WHEN 'DELETE_CUSTOMER' THEN customer_id
                            WHEN 'DELETE_EQUIPMENT' THEN equipment_id
                            WHEN 'DELETE_STORE' THEN store_id
                            WHEN 'DELETE_EMPLOYEE' THEN employee_id
                            WHEN 'DELETE_RENTAL' THEN rental_id END AS target_id
    FROM change_requests
),
present(change_type, target_id) AS (
    SELECT 'DELETE_CUSTOMER', customer_id FROM renters
    UNION ALL SELECT 'DELETE_EQUIPMENT', equipment_id FROM equipment
    UNION ALL SELECT 'DELETE_STORE', store_id FROM shops
    UNION ALL SELECT 'DELETE_EMPLOYEE', employee_id FROM employees
    UNION ALL SELECT 'DELETE_RENTAL', rental_id FROM rentals
),
uses(change_type, target_id) AS (
    SELECT 'DELETE_CUSTOMER', customer_id FROM rentals
    UNION ALL SELECT 'DELETE_EQUIPMENT', equipment_id FROM rental_lines
    UNION ALL SELECT 'DELETE_STORE', store_id FROM employees
    UNION ALL SELECT 'DELETE_EMPLOYEE', employee_id FROM rentals
    UNION ALL SELECT 'DELETE_EMPLOYEE', employee_id FROM ratings
    UNION ALL SELECT 'DELETE_RENTAL', rental_id FROM rental_lines
    UNION ALL SELECT 'DELETE_RENTAL', rental_id FROM ratings
),
counted AS (
    SELECT change_type, target_id, count(u.target_id) AS users
    FROM present LEFT JOIN uses u USING (change_type, target_id) GROUP BY ALL
)
SELECT change_type, target_id,
       CASE WHEN users IS NULL THEN 'not_found' WHEN users > 0 THEN 'blocked' ELSE 'allowed' END
           AS status,
       coalesce(users, 0) AS blocking_rows
FROM targets LEFT JOIN counted USING (change_type, target_id)
WHERE target_id IS NOT NULL
