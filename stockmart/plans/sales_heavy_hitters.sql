-- Products with at least one percent of all units sold (appended to base_tables.sql).
, per_product AS (
    SELECT product_id, sum(quantity) AS units FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
), total AS (SELECT sum(quantity) AS total FROM sales)
SELECT product_id, CAST(units AS DOUBLE) AS units_estimate, units / total AS share_estimate
FROM per_product, total WHERE units >= 0.01 * total
