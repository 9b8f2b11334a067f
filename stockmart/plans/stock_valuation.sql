-- Counted units and value per store and count day; exact repeats once.
WITH rows AS (
    SELECT DISTINCT * FROM opening_stock
    UNION ALL
    SELECT DISTINCT * FROM closing_stock
)
SELECT count_date, store AS store_id, count(DISTINCT brand) AS products,
       CAST(sum(on_hand) AS BIGINT) AS units,
       sum(CASE WHEN on_hand IS NOT NULL AND price IS NOT NULL THEN on_hand * price END) AS value
FROM rows GROUP BY count_date, store
