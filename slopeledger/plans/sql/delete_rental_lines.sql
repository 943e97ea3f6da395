-- The lines that no request deletes.
SELECT rental_id, equipment_id, quantity, entered_at
FROM rental_lines
ANTI JOIN (FROM change_requests WHERE change_type = 'DELETE_LINE') USING (rental_id, equipment_id)
