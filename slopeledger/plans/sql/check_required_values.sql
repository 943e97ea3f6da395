-- Every required value that an incoming row lacks.
WITH gaps AS (
    SELECT 'desk_feed' AS table_name, feed_id AS row_id, unnest([
        CASE WHEN row_type IN ('RENTAL', 'LINE') AND rental_id IS NULL THEN 'rental_id' END,
        CASE WHEN row_type = 'RENTAL' AND customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN row_type = 'RENTAL' AND employee_id IS NULL THEN 'employee_id' END,
        CASE WHEN row_type = 'RENTAL' AND start_date IS NULL THEN 'start_date' END,
        CASE WHEN row_type = 'RENTAL' AND return_date IS NULL THEN 'return_date' END,
        CASE WHEN row_type = 'LINE' AND equipment_id IS NULL THEN 'equipment_id' END,
        CASE WHEN row_type = 'LINE' AND quantity IS NULL THEN 'quantity' END,
        CASE WHEN row_type = 'RETURN' AND time_stamp IS NULL THEN 'time_stamp' END
    ]) AS column_name
    FROM desk_feed
    UNION
    SELECT 'signups', signup_id, unnest([
        CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN last_name IS NULL THEN 'last_name' END,
        CASE WHEN email IS NULL THEN 'email' END
    ])
    FROM signups
)
SELECT * FROM gaps WHERE column_name IS NOT NULL
