-- The product dimension (appended to products_history.sql).
SELECT * FROM dim_product
