-- The sales base table as its load builds it (appended to base_tables.sql).
SELECT sales_id, store_id, product_id, sales_date, quantity, sales_price, total_amount, excise_tax FROM sales
