-- The spread of scores per category and brand.
WITH products AS (
    SELECT DISTINCT rental_id, category, brand FROM rental_lines JOIN equipment USING (equipment_id)
)
SELECT category, brand,
       count(*) FILTER (rating = 0) AS score_0, count(*) FILTER (rating = 1) AS score_1,
       count(*) FILTER (rating = 2) AS score_2, count(*) FILTER (rating = 3) AS score_3,
       count(*) FILTER (rating = 4) AS score_4, count(*) FILTER (rating = 5) AS score_5,
       count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 0 AND 5) AS unscored,
       avg(rating) FILTER (rating BETWEEN 0 AND 5) AS average_rating
FROM ratings JOIN products USING (rental_id) GROUP BY category, brand
