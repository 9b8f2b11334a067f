-- Product versions valid at 2017-01-02 12:00:00 (appended to products_history.sql).
SELECT product_id, product_key, description, size, volume, size_category
FROM dim_product
WHERE valid_from <= TIMESTAMP '2017-01-02 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2017-01-02 12:00:00' < valid_to)
