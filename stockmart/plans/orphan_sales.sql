-- Sales whose store or product is not in the master tables (appended to base_tables.sql).
SELECT sales_id, store_id, product_id,
       store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores) AS missing_store,
       product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS missing_product
FROM sales
WHERE (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores))
   OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
