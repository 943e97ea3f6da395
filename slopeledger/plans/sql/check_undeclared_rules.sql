-- The stored mistakes that no declared rule forbids.
WITH returns AS (FROM rentals JOIN rental_log USING (rental_id) WHERE event_type = 'RETURN')
SELECT 'reversed_dates' AS rule_name, rental_id AS subject_id
FROM rentals WHERE return_date < start_date
UNION SELECT 'no_lines', rental_id FROM rentals ANTI JOIN rental_lines USING (rental_id)
UNION SELECT 'other_employee_rated', rental_id
FROM rentals r JOIN ratings g USING (rental_id) WHERE r.employee_id <> g.employee_id
UNION SELECT 'returned_twice', rental_id FROM returns GROUP BY rental_id HAVING count(*) > 1
UNION SELECT 'returned_before_start', rental_id FROM returns WHERE time_stamp::DATE < start_date
UNION SELECT 'unknown_manager', e.employee_id
FROM employees e ANTI JOIN employees m ON e.manager_id = m.employee_id
WHERE e.manager_id IS NOT NULL
UNION SELECT 'unknown_store_manager', s.store_id
FROM shops s ANTI JOIN employees m ON s.manager_id = m.employee_id WHERE s.manager_id IS NOT NULL
