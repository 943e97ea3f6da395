-- Every row whose item, customer or store gets a new id.
WITH asked(kind, request_id, old_id, new_id) AS (
    SELECT change_type, request_id,
           CASE change_type WHEN 'REKEY_EQUIPMENT' THEN equipment_id
                WHEN 'REKEY_CUSTOMER' THEN customer_id ELSE store_id END,
           CASE change_type WHEN 'REKEY_EQUIPMENT' THEN new_equipment_id
                WHEN 'REKEY_CUSTOMER' THEN new_customer_id ELSE new_store_id END
    FROM rekey_requests
),
targets(kind, table_name, row_id, old_id) AS (
    SELECT 'REKEY_EQUIPMENT', 'equipment', equipment_id, equipment_id FROM equipment
    UNION ALL SELECT 'REKEY_CUSTOMER', 'renters', customer_id, customer_id FROM renters
    UNION ALL SELECT 'REKEY_STORE', 'shops', store_id, store_id FROM shops
),
wishes AS (
    SELECT * FROM asked SEMI JOIN targets USING (kind, old_id)
    QUALIFY row_number() OVER (PARTITION BY kind, old_id ORDER BY request_id DESC) = 1
),
moves AS (
    SELECT w.* FROM wishes w ANTI JOIN targets t ON t.kind = w.kind AND t.old_id = w.new_id
    WHERE w.new_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY w.kind, w.new_id) = 1
),
holders AS (
    FROM targets
    UNION ALL SELECT 'REKEY_EQUIPMENT', 'rental_lines', rental_id, equipment_id FROM rental_lines
    UNION ALL SELECT 'REKEY_CUSTOMER', 'rentals', rental_id, customer_id FROM rentals
    UNION ALL SELECT 'REKEY_STORE', 'employees', employee_id, store_id FROM employees
)
SELECT table_name, row_id, old_id, new_id FROM holders JOIN moves USING (kind, old_id)
