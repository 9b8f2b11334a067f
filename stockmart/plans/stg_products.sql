-- Staging view of products (appended to base_tables.sql).
SELECT product_id, description, size, volume, classification FROM products
