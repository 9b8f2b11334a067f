-- Every product version after all runs (appended to products_history.sql).
SELECT * FROM products_history
