-- Sales per size band of the current product version (appended to products_history.sql).
, sales AS (
    SELECT CAST(brand AS INTEGER) AS product_id, sales_quantity AS quantity, sales_dollars AS total_amount
    FROM daily_sales
)
SELECT d.size_category, count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS units,
       sum(s.total_amount) AS revenue
FROM sales s LEFT JOIN (SELECT * FROM dim_product WHERE is_current) d ON s.product_id = d.product_id
GROUP BY d.size_category
