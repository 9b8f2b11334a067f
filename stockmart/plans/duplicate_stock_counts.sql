-- Store and brand pairs counted more than once in a stock table.
SELECT 'opening_stock' AS stock_table, store AS store_id, brand AS product_id,
       count(*) AS row_count, count(DISTINCT on_hand) AS distinct_on_hand
FROM opening_stock WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand HAVING count(*) > 1
UNION ALL
SELECT 'closing_stock', store, brand, count(*), count(DISTINCT on_hand)
FROM closing_stock WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand HAVING count(*) > 1
