-- Every item's price before and after its requests.
WITH changes AS (
    SELECT DISTINCT * FROM change_requests WHERE change_type = 'SET_PRICE' AND new_price IS NOT NULL
)
SELECT equipment_id, e.price_per_day AS old_price,
       coalesce(arg_max(new_price, change_id), e.price_per_day) AS price_per_day,
       count(change_id) AS updates
FROM equipment e LEFT JOIN changes USING (equipment_id)
GROUP BY equipment_id, e.price_per_day
