-- The products base table as its load builds it (appended to base_tables.sql).
SELECT product_id, description, size, volume, classification FROM products
