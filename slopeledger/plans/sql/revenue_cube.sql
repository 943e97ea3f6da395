-- Units, revenue and rentals for every subset of month, store and category.
WITH lines AS (
    SELECT *, date_trunc('month', start_date)::DATE AS start_month
    FROM rental_lines JOIN rentals USING (rental_id) JOIN equipment USING (equipment_id)
    LEFT JOIN employees USING (employee_id)
)
SELECT ['msc', 'ms', 'mc', 'm', 'sc', 's', 'c', 'all']
           [grouping(start_month, store_id, category) + 1] AS grouped_by,
       start_month, store_id, category, sum(quantity)::BIGINT AS units,
       sum(quantity * price_per_day * (return_date - start_date))::DECIMAL(20, 2) AS revenue,
       count(DISTINCT rental_id) AS rental_count
FROM lines GROUP BY CUBE (start_month, store_id, category) HAVING count(*) > 0
