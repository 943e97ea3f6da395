-- The violations per entered table, given that keys and required values are sound.
WITH judged(table_name, problems) AS (
    SELECT 'shops', [
        CASE WHEN length(store_name) > 50 THEN 'too_long' END,
        CASE WHEN store_maintenance_costs NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END
    ] FROM shops
    UNION ALL SELECT 'employees', [
        CASE WHEN length(first_name) > 25 THEN 'too_long' END,
        CASE WHEN length(last_name) > 25 THEN 'too_long' END
    ] FROM employees
    UNION ALL SELECT 'renters', [
        CASE WHEN length(first_name) > 25 THEN 'too_long' END,
        CASE WHEN length(last_name) > 25 THEN 'too_long' END,
        CASE WHEN length(email) > 100 THEN 'too_long' END,
        CASE WHEN length(phone_number) > 15 THEN 'too_long' END,
        CASE WHEN count(*) OVER (PARTITION BY strip_accents(lower(rtrim(email, ' ')))) > 1
             THEN 'duplicate' END
    ] FROM renters
    UNION ALL SELECT 'equipment', [
        CASE WHEN upper(rtrim(category, ' ')) NOT IN
             ('HELMET', 'GOGGLES', 'SKIS', 'SKI BOOTS', 'SNOWBOARD', 'SNOWBOARD BOOTS')
             THEN 'bad_enum' END,
        CASE WHEN upper(rtrim(brand, ' ')) NOT IN ('SALOMON', 'ATOMIC', 'HEAD', 'ROSSIGNOL')
             THEN 'bad_enum' END,
        CASE WHEN length(size) > 50 THEN 'too_long' END,
        CASE WHEN stock NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END
    ] FROM equipment
    UNION ALL SELECT 'rentals', [] FROM rentals
    UNION ALL SELECT 'rental_lines', [
        CASE WHEN quantity NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END
    ] FROM rental_lines
    UNION ALL SELECT 'ratings', [
        CASE WHEN rating NOT BETWEEN 0 AND 5 THEN 'out_of_range' END
    ] FROM ratings
    UNION ALL SELECT 'rental_log', [
        CASE WHEN upper(rtrim(event_type, ' ')) NOT IN ('RENTAL', 'RETURN', 'PAYMENT')
             THEN 'bad_enum' END
    ] FROM rental_log
),
missing_ids(table_name, id) AS (
    SELECT DISTINCT 'employees', store_id FROM employees ANTI JOIN shops USING (store_id)
    UNION ALL
    SELECT DISTINCT 'rentals', customer_id FROM rentals ANTI JOIN renters USING (customer_id)
    UNION ALL
    SELECT DISTINCT 'rentals', employee_id FROM rentals ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT DISTINCT 'rental_lines', rental_id FROM rental_lines ANTI JOIN rentals USING (rental_id)
    UNION ALL
    SELECT DISTINCT 'rental_lines', equipment_id
    FROM rental_lines ANTI JOIN equipment USING (equipment_id)
    UNION ALL
    SELECT DISTINCT 'ratings', rental_id FROM ratings ANTI JOIN rentals USING (rental_id)
    UNION ALL
    SELECT DISTINCT 'ratings', employee_id FROM ratings ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT DISTINCT 'rental_log', rental_id FROM rental_log ANTI JOIN rentals USING (rental_id)
),
findings AS (
    SELECT table_name, unnest(list_append(problems, 'row')) AS finding FROM judged
    UNION ALL SELECT table_name, 'orphan' FROM missing_ids WHERE id IS NOT NULL
    UNION ALL
    SELECT unnest(['shops', 'employees', 'renters', 'equipment', 'rentals', 'rental_lines',
                   'ratings', 'rental_log']), 'present'
)
PIVOT findings
ON finding IN (
    'row' AS row_count, 'missing', 'duplicate', 'orphan', 'bad_enum', 'too_long', 'out_of_range',
    'overflow'
)
USING count(*) GROUP BY table_name
