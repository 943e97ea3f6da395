-- The status of every uploaded item, and the values of those loaded.
WITH uploads AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
               THEN payload END AS doc
    FROM import_rows
),
texts AS (
    SELECT import_id, equipment_id, doc, doc ->> 'size' AS size,
           upper(rtrim(doc ->> 'category', ' ')) AS category,
           upper(rtrim(doc ->> 'brand', ' ')) AS brand,
           doc ->> 'price_per_day' AS price, doc ->> 'stock' AS units
    FROM uploads WHERE row_type = 'EQUIPMENT'
),
checked AS (
    SELECT *, try_cast(price AS DECIMAL(38, 2)) AS cents, try_cast(units AS BIGINT) AS stock,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN equipment_id IS NULL OR category IS NULL OR brand IS NULL OR price IS NULL
                     THEN 'missing'
                WHEN category NOT IN
                     ('HELMET', 'GOGGLES', 'SKIS', 'SKI BOOTS', 'SNOWBOARD', 'SNOWBOARD BOOTS')
                     OR brand NOT IN ('SALOMON', 'ATOMIC', 'HEAD', 'ROSSIGNOL') THEN 'bad_enum'
                WHEN length(size) > 50 OR NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
                     OR cents IS NULL OR abs(cents) >= 100000000
                     OR NOT regexp_full_match(units, '-?[0-9]+')
                     OR units IS NOT NULL AND coalesce(stock, -1) NOT BETWEEN 0 AND 4294967295
                     THEN 'bad_value' END AS fault
    FROM texts
),
loaded AS (
    SELECT import_id, category, brand, size, try_cast(cents AS DECIMAL(10, 2)) AS price_per_day,
           stock
    FROM checked ANTI JOIN equipment USING (equipment_id)
    WHERE fault IS NULL
    QUALIFY import_id = min(import_id) OVER (PARTITION BY equipment_id)
)
SELECT import_id, c.equipment_id,
       coalesce(c.fault, if(l.import_id IS NULL, 'duplicate', 'accepted')) AS status,
       l.category, l.brand, l.size, l.price_per_day, l.stock
FROM checked c LEFT JOIN loaded l USING (import_id)
