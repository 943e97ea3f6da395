-- Every employee after the changes of id.
WITH wishes AS (
    SELECT employee_id AS old_id, new_employee_id AS new_id
    FROM change_requests SEMI JOIN employees USING (employee_id)
    WHERE change_type = 'REKEY_EMPLOYEE'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
),
moves AS (
    SELECT * FROM wishes WHERE new_id NOT IN (SELECT employee_id FROM employees)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
)
SELECT e.employee_id AS old_employee_id, coalesce(new_id, e.employee_id) AS employee_id, manager_id,
       EXISTS (FROM moves gone WHERE gone.old_id = e.manager_id) AS manager_stale,
       (SELECT count(*) FROM rentals r WHERE r.employee_id = m.old_id) AS rentals_moved,
       (SELECT count(*) FROM ratings r WHERE r.employee_id = m.old_id) AS ratings_moved
FROM employees e LEFT JOIN moves m ON m.old_id = e.employee_id
