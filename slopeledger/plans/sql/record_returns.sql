-- The status of every return, and the units that it puts back.
WITH feed AS (SELECT DISTINCT * FROM desk_feed),
new_lines AS (
    SELECT feed_id, rental_id, equipment_id, quantity
    FROM feed ANTI JOIN rental_lines USING (rental_id, equipment_id)
    WHERE row_type = 'LINE' AND rental_id IS NOT NULL AND equipment_id IS NOT NULL
      AND quantity BETWEEN 0 AND 4294967295
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY rental_id, equipment_id)
),
lines AS (
    SELECT * FROM (FROM rental_lines UNION ALL BY NAME FROM new_lines)
    SEMI JOIN equipment USING (equipment_id)
),
judged AS (
    SELECT feed_id, rental_id,
           CASE WHEN time_stamp IS NULL THEN 'missing'
                WHEN rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals)
                     AND NOT EXISTS (FROM feed f WHERE f.row_type = 'RENTAL'
                                     AND f.rental_id = r.rental_id AND f.feed_id < r.feed_id)
                     THEN 'orphan'
                ELSE 'accepted' END AS status
    FROM feed r WHERE row_type = 'RETURN'
)
SELECT j.feed_id, j.rental_id, j.status,
       coalesce(sum(l.quantity) FILTER (j.status = 'accepted'
           AND coalesce(l.feed_id < j.feed_id, true)),
                0)::BIGINT AS units_restocked
FROM judged j LEFT JOIN lines l USING (rental_id)
GROUP BY j.feed_id, j.rental_id, j.status
