-- On-hand units per product and store at the end of 2016-06-30 (appended to base_tables.sql).
, moves AS (
    SELECT product_id, store_id, receiving_date AS d, coalesce(quantity, 0) AS delta FROM purchase_items
    UNION ALL
    SELECT product_id, store_id, sales_date, -coalesce(quantity, 0) FROM sales
)
SELECT product_id, store_id, CAST(sum(delta) AS BIGINT) AS on_hand_quantity, max(d) AS last_movement_date
FROM moves WHERE d IS NOT NULL AND d <= DATE '2016-06-30'
GROUP BY product_id, store_id
