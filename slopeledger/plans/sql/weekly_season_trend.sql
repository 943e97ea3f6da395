-- Units per category and week in both seasons.
WITH seasons(season, first_day, last_day) AS (
    VALUES (2022, DATE '2022-12-01', DATE '2023-05-31'),
           (2023, DATE '2023-12-01', DATE '2024-05-31')
),
lines AS (
    SELECT category, season, (start_date - first_day) // 7 + 1 AS week_no, quantity
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    JOIN seasons ON start_date BETWEEN first_day AND last_day
),
weeks AS (
    SELECT category, week_no::INTEGER AS week_no,
           sum(if(season = 2022, quantity, 0))::BIGINT AS units_1,
           sum(if(season = 2023, quantity, 0))::BIGINT AS units_2
    FROM (SELECT DISTINCT category, unnest(range(1, 28)) AS week_no FROM equipment)
    LEFT JOIN lines USING (category, week_no) GROUP BY ALL
)
SELECT *, (sum(units_1) OVER so_far)::BIGINT AS to_date_1,
       (sum(units_2) OVER so_far)::BIGINT AS to_date_2,
       ((to_date_2 - to_date_1) * 100 / nullif(to_date_1, 0))::DECIMAL(30, 10)::DECIMAL(20, 2)
           AS pace_percent
FROM weeks WINDOW so_far AS (PARTITION BY category ORDER BY week_no)
