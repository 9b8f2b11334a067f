-- Every line after the first with the same content.
WITH s AS (
    SELECT 'daily_sales' AS source, line_no, sales_quantity AS units, sales_dollars AS dollars,
           min(line_no) OVER (PARTITION BY inventory_id, store, brand, description, size, sales_quantity, sales_dollars, sales_price,
                              sales_date, volume, classification, excise_tax, vendor_no, vendor_name) AS first_line_no
    FROM daily_sales
), p AS (
    SELECT 'purchase_lines' AS source, line_no, quantity AS units, dollars,
           min(line_no) OVER (PARTITION BY inventory_id, store, brand, description, size, vendor_number, vendor_name, po_number, po_date,
                              receiving_date, invoice_date, pay_date, purchase_price, quantity, dollars, classification) AS first_line_no
    FROM purchase_lines
)
SELECT source, line_no, first_line_no, units, dollars FROM (SELECT * FROM s UNION ALL BY NAME SELECT * FROM p)
WHERE line_no != first_line_no
