-- Staging view of sales (appended to base_tables.sql).
SELECT sales_id, store_id, product_id, sales_date, quantity, sales_price, total_amount, excise_tax FROM sales
