-- Every row whose rental gets a new id.
WITH wishes AS (
    SELECT rental_id AS old_id, new_rental_id AS new_id
    FROM change_requests SEMI JOIN rentals USING (rental_id)
    WHERE change_type = 'REKEY_RENTAL'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id DESC) = 1
),
moves AS (
    SELECT * FROM wishes WHERE new_id NOT IN (SELECT rental_id FROM rentals)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
),
holders(table_name, old_id, other_id) AS (
    SELECT 'rentals', rental_id, customer_id FROM rentals
    UNION ALL SELECT 'rental_lines', rental_id, equipment_id FROM rental_lines
    UNION ALL SELECT 'ratings', rental_id, employee_id FROM ratings
    UNION ALL SELECT 'rental_log', rental_id, log_id FROM rental_log
)
SELECT table_name, old_id AS old_rental_id, other_id, new_id AS rental_id
FROM holders JOIN moves USING (old_id)
