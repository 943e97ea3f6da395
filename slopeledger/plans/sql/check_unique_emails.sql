-- The sign-ups whose email is not theirs alone.
WITH arriving AS (
    SELECT DISTINCT signup_id, email, strip_accents(lower(rtrim(email, ' '))) AS email_key
    FROM signups WHERE email IS NOT NULL
),
owners AS (
    SELECT strip_accents(lower(rtrim(email, ' '))) AS email_key, min(customer_id) AS customer_id
    FROM renters GROUP BY ALL
)
SELECT signup_id, email, customer_id, count(*) OVER same AS signup_count,
       min(signup_id) OVER same AS first_signup_id
FROM arriving LEFT JOIN owners USING (email_key)
WINDOW same AS (PARTITION BY email_key)
QUALIFY customer_id IS NOT NULL OR signup_count > 1
