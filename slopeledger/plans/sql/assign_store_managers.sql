-- Every store after its last manager request.
WITH latest AS (
    SELECT store_id, employee_id FROM change_requests WHERE change_type = 'SET_MANAGER'
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY change_id DESC) = 1
)
SELECT store_id, store_name, if(l.store_id IS NULL, s.manager_id, l.employee_id) AS manager_id,
       store_maintenance_costs, l.store_id IS NOT NULL AS updated
FROM shops s LEFT JOIN latest l USING (store_id)
