-- Staging view of stores (appended to base_tables.sql).
SELECT store_id, city FROM stores
