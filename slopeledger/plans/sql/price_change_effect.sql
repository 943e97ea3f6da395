-- The units entered in the four weeks before and after each price change.
WITH changes AS (
    SELECT change_id, equipment_id, requested_at, new_price,
           coalesce(lag(new_price)
                        OVER (PARTITION BY equipment_id ORDER BY requested_at, change_id),
                    price_per_day) AS old_price
    FROM (SELECT DISTINCT * FROM change_requests) JOIN equipment USING (equipment_id)
    WHERE change_type = 'SET_PRICE' AND new_price IS NOT NULL
)
SELECT change_id, equipment_id, old_price, new_price,
       sum(if(entered_at >= requested_at - INTERVAL 28 DAY
           AND entered_at < requested_at, quantity, 0))
           ::BIGINT AS units_before,
       sum(if(entered_at >= requested_at
           AND entered_at < requested_at + INTERVAL 28 DAY, quantity, 0))
           ::BIGINT AS units_after
FROM changes LEFT JOIN rental_lines USING (equipment_id) GROUP BY ALL
