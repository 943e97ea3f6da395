-- How many rows go with each erased customer.
SELECT customer_id,
       (SELECT count(*) FROM rentals WHERE customer_id = c.customer_id) AS rentals_deleted,
       (SELECT count(*) FROM rentals JOIN rental_lines USING (rental_id)
        WHERE customer_id = c.customer_id) AS lines_deleted,
       (SELECT count(*) FROM rentals JOIN ratings USING (rental_id)
        WHERE customer_id = c.customer_id) AS ratings_deleted,
       (SELECT count(*) FROM rentals JOIN rental_log USING (rental_id)
        WHERE customer_id = c.customer_id) AS log_rows_deleted
FROM renters c
SEMI JOIN (FROM change_requests WHERE change_type = 'DELETE_CUSTOMER') USING (customer_id)
