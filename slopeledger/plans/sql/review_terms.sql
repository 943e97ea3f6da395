-- The scores that go with each word of the reviews.
WITH uses AS (
    SELECT DISTINCT rental_id, employee_id, rating,
           unnest(regexp_split_to_array(lower(review), '\PL+')) AS term
    FROM ratings WHERE rating IS NOT NULL
)
SELECT term, count(*) AS reviews, count(*) FILTER (rating <= 2) AS low_reviews,
       avg(rating) AS average_rating
FROM uses WHERE term <> '' GROUP BY term
