-- The status of every store and employee, and the automatic id of its store.
WITH stores AS (
    SELECT store_id AS given_id,
           CASE WHEN length(store_name) > 50 THEN 'too_long'
                WHEN store_maintenance_costs NOT BETWEEN 0 AND 4294967295 THEN 'range'
                ELSE 'accepted' END AS status
    FROM shops
),
ids AS (
    SELECT given_id, row_number() OVER (ORDER BY given_id) AS id
    FROM stores WHERE status = 'accepted'
)
SELECT 'shops' AS table_name, given_id, status, id AS store_id
FROM stores LEFT JOIN ids USING (given_id)
UNION ALL
SELECT 'employees', employee_id,
       CASE WHEN length(first_name) > 25 OR length(last_name) > 25 THEN 'too_long'
            WHEN store_id IS NOT NULL AND id IS NULL THEN 'orphan'
            ELSE 'accepted' END AS status,
       CASE WHEN status = 'accepted' THEN id END
FROM employees LEFT JOIN ids ON store_id = given_id
