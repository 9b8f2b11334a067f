-- Revenue, cost at average purchase cost, and margin per product (appended to base_tables.sql).
, sold AS (
    SELECT product_id, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
), cost AS (
    SELECT product_id, CASE WHEN sum(quantity) <> 0 THEN sum(total_amount) / sum(quantity) END AS avg_cost
    FROM purchase_items WHERE total_amount IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id
)
SELECT s.product_id, s.revenue, s.units_sold, c.avg_cost, s.units_sold * c.avg_cost AS cogs,
       s.revenue - s.units_sold * c.avg_cost AS margin
FROM sold s LEFT JOIN cost c ON s.product_id = c.product_id
