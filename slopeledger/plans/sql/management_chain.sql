-- The top of each employee's chain of managers.
WITH RECURSIVE below AS (
    SELECT e.employee_id, if(e.manager_id IS NULL, 'rooted', 'dangling') AS ending,
           e.employee_id AS top_id, 0 AS depth
    FROM employees e ANTI JOIN employees m ON e.manager_id = m.employee_id
    UNION ALL
    SELECT e.employee_id, ending, top_id, depth + 1
    FROM below b JOIN employees e ON e.manager_id = b.employee_id
)
SELECT employee_id, coalesce(ending, 'loop') AS chain_status, top_id, depth
FROM employees LEFT JOIN below USING (employee_id)
