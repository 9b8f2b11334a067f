-- The store dimension (appended to stores_history.sql).
SELECT scd_id AS store_key, store_id, city, valid_from, valid_to, valid_to IS NULL AS is_current
FROM stores_history
