-- Staging view of purchase items, product before store (appended to base_tables.sql).
SELECT purchase_item_id, purchase_id, product_id, store_id, quantity, purchase_price, total_amount, receiving_date
FROM purchase_items
