-- The groups of customers that shared phone numbers and mailbox names connect.
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM renters WHERE trim(contact, '0') <> ''
    UNION ALL
    SELECT customer_id, 'mailbox', lower(trim(split_part(email, '@', 1), ' ')) AS contact
    FROM renters WHERE contains(email, '@') AND contact <> ''
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM renters
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.member JOIN contacts b USING (kind, contact)
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size
FROM reached GROUP BY customer_id
