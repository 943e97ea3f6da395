-- The status of every sign-up, and the id of each new customer.
WITH checked AS (
    SELECT DISTINCT signup_id, email, strip_accents(lower(rtrim(email, ' '))) AS email_key,
           CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'missing'
                WHEN length(first_name) > 25 OR length(last_name) > 25 OR length(email) > 100
                     OR length(phone_number) > 15 THEN 'too_long' END AS fault
    FROM signups
),
judged AS (
    SELECT signup_id, email,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN email_key IN (SELECT strip_accents(lower(rtrim(email, ' '))) FROM renters)
                     OR signup_id > min(signup_id) OVER (PARTITION BY email_key, fault)
                     THEN 'duplicate'
                ELSE 'accepted' END AS status
    FROM checked
)
SELECT signup_id, email, status,
       CASE WHEN status = 'accepted'
            THEN (SELECT coalesce(max(customer_id), 0) FROM renters)
                 + row_number() OVER (PARTITION BY status ORDER BY signup_id) END AS customer_id
FROM judged
