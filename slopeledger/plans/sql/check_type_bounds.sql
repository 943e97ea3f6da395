-- The incoming values that do not fit their column.
WITH uploads AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows
),
payload_rules(row_type, column_name, problem, most) AS (
    VALUES ('EQUIPMENT', 'size', 'too_long', 50), ('RATING', 'review', 'too_long', 100),
           ('EQUIPMENT', 'stock', 'out_of_range', 4294967295),
           ('EQUIPMENT', 'price_per_day', 'overflow', 99999999.99),
           ('PAYMENT', 'amount', 'overflow', 99999999.99)
),
measured(table_name, row_id, column_name, problem, most, value) AS (
    SELECT 'import_rows', import_id, column_name, problem, most, doc ->> column_name
    FROM uploads JOIN payload_rules USING (row_type)
    UNION SELECT 'desk_feed', feed_id, 'quantity', 'out_of_range', 4294967295, quantity::VARCHAR
    FROM desk_feed WHERE row_type = 'LINE'
    UNION SELECT 'signups', signup_id, 'first_name', 'too_long', 25, first_name FROM signups
    UNION SELECT 'signups', signup_id, 'last_name', 'too_long', 25, last_name FROM signups
    UNION SELECT 'signups', signup_id, 'email', 'too_long', 100, email FROM signups
    UNION SELECT 'signups', signup_id, 'phone_number', 'too_long', 15, phone_number FROM signups
)
SELECT table_name, row_id, column_name, problem
FROM measured
WHERE CASE problem
    WHEN 'too_long' THEN length(value) > most
    WHEN 'out_of_range' THEN regexp_full_match(value, '-?[0-9]+')
        AND coalesce(try_cast(value AS BIGINT), -1) NOT BETWEEN 0 AND most
    ELSE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        AND coalesce(abs(try_cast(value AS DECIMAL(38, 2))) > most, true)
END
