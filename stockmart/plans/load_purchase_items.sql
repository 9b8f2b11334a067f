-- The purchase_items base table as its load builds it (appended to base_tables.sql).
SELECT purchase_item_id, purchase_id, store_id, product_id, quantity, purchase_price, total_amount, receiving_date
FROM purchase_items
