-- Positive closing counts with no sale in the 90 days before the count day
-- (appended to base_tables.sql).
, counts AS (
    SELECT store AS store_id, brand AS product_id, max(TRY_CAST(count_date AS DATE)) AS count_date,
           max(on_hand) AS on_hand, max(price) AS price
    FROM closing_stock WHERE store IS NOT NULL AND brand IS NOT NULL
    GROUP BY store, brand HAVING max(on_hand) > 0
), last_sale AS (
    SELECT c.store_id, c.product_id, max(s.sales_date) AS last_sale_date
    FROM counts c JOIN sales s ON s.store_id = c.store_id AND s.product_id = c.product_id
    WHERE s.sales_date IS NOT NULL AND s.sales_date <= c.count_date
    GROUP BY c.store_id, c.product_id
)
SELECT c.store_id, c.product_id, c.count_date, c.on_hand, c.on_hand * c.price AS value, l.last_sale_date
FROM counts c LEFT JOIN last_sale l ON c.store_id = l.store_id AND c.product_id = l.product_id
WHERE l.last_sale_date IS NULL OR date_diff('day', l.last_sale_date, c.count_date) > 90
