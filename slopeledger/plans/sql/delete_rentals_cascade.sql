-- What becomes of each rental that is to be deleted.
WITH lines_left AS (
    FROM rental_lines
    ANTI JOIN (FROM change_requests WHERE change_type = 'DELETE_LINE')
        USING (rental_id, equipment_id)
),
judged AS (
    SELECT DISTINCT rental_id,
           CASE WHEN rental_id NOT IN (SELECT rental_id FROM rentals) THEN 'not_found'
                WHEN rental_id IN (SELECT rental_id FROM lines_left)
                     OR rental_id IN (SELECT rental_id FROM ratings) THEN 'blocked'
                ELSE 'deleted' END AS status
    FROM change_requests WHERE change_type = 'DELETE_RENTAL' AND rental_id IS NOT NULL
)
SELECT rental_id, status,
       (SELECT count(*) FROM rental_log g
        WHERE g.rental_id = j.rental_id AND status = 'deleted') AS log_rows_deleted,
       (SELECT least(count(*), 1) FROM rental_lines l JOIN equipment USING (equipment_id)
        WHERE l.rental_id = j.rental_id AND status = 'deleted') AS payments_deleted
FROM judged j
