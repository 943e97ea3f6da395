-- Each customer's runs of consecutive days covered by a rental.
WITH covered AS (
    SELECT customer_id, start_date,
           unnest(generate_series(start_date, return_date, INTERVAL 1 DAY))::DATE AS day
    FROM rentals WHERE return_date >= start_date
),
runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS run
    FROM covered
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY run) AS stay_no,
       min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (day = start_date) AS rental_count
FROM runs GROUP BY customer_id, run
