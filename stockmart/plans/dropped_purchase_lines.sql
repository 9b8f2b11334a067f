-- Purchase lines the purchase-item load drops, with the reasons (appended to base_tables.sql).
, flagged AS (
    SELECT line_no, po_number, store, brand,
           NOT EXISTS (SELECT 1 FROM purchase_headers h WHERE h.po_number IS NOT DISTINCT FROM l.po_number) AS unknown_po,
           store IS NULL OR store NOT IN (SELECT store_id FROM stores) AS unknown_store,
           brand IS NULL OR brand NOT IN (SELECT product_id FROM products) AS unknown_product
    FROM purchase_lines l
)
SELECT * FROM flagged WHERE unknown_po OR unknown_store OR unknown_product
