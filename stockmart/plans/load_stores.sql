-- The stores base table as its load builds it (appended to base_tables.sql).
SELECT store_id, city FROM stores
