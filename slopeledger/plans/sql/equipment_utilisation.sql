-- How much of each item was booked in each season.
WITH seasons(season, first_day, last_day) AS (
    VALUES (2022, DATE '2022-12-01', DATE '2023-05-31'),
           (2023, DATE '2023-12-01', DATE '2024-05-31')
),
line_days AS (
    SELECT equipment_id, quantity,
           unnest(range(start_date, return_date, INTERVAL 1 DAY))::DATE AS day
    FROM rental_lines JOIN rentals USING (rental_id) WHERE return_date > start_date
),
daily AS (
    SELECT equipment_id, season, day, sum(quantity) AS units
    FROM line_days JOIN seasons ON day BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT equipment_id, season, coalesce(sum(units), 0)::BIGINT AS unit_days,
       coalesce(max(units), 0)::BIGINT AS peak_units,
       unit_days / (nullif(stock, 0) * if(season = 2022, 182, 183)) AS utilisation
FROM (SELECT *, unnest([2022, 2023]) AS season FROM equipment)
LEFT JOIN daily USING (equipment_id, season)
GROUP BY equipment_id, season, stock
