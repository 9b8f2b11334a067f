-- The six base tables as DuckDB common table expressions over the raw
-- extracts (price_list, purchase_lines, invoices, daily_sales, closing_stock).
-- Each query's reference SQL appends its own CTEs and final SELECT to this.
WITH
latest_price_list AS (
    SELECT * FROM price_list
    WHERE extract_date = (SELECT max(extract_date) FROM price_list)
),
products AS (
    SELECT
        CAST(brand AS INTEGER) AS product_id,
        CASE WHEN description IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None', 'n/a', 'nan', '#N/A') THEN NULL ELSE description END AS description,
        CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None', 'n/a', 'nan', '#N/A') THEN NULL ELSE size END AS size,
        CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round_even(TRY_CAST(volume AS DECIMAL(38, 10)), 0) AS INTEGER) END AS volume,
        CASE WHEN regexp_full_match(classification, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round_even(TRY_CAST(classification AS DECIMAL(38, 10)), 0) AS INTEGER) END AS classification
    FROM latest_price_list
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY line_no) = 1
),
vendors AS (
    SELECT
        CAST(vendor_number AS INTEGER) AS vendor_id,
        CASE WHEN vendor_name IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN NULL ELSE vendor_name END AS vendor_name
    FROM purchase_lines
    QUALIFY row_number() OVER (PARTITION BY vendor_number ORDER BY line_no) = 1
),
stores AS (
    SELECT
        CAST(store AS INTEGER) AS store_id,
        regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS city
    FROM (SELECT DISTINCT store, city FROM closing_stock)
),
purchase_headers AS (
    SELECT
        CAST(vendor_number AS INTEGER) AS vendor_id,
        CAST(po_number AS INTEGER) AS po_number,
        CAST(strptime(po_date, '%Y-%m-%d') AS DATE) AS po_date,
        CAST(strptime(invoice_date, '%Y-%m-%d') AS DATE) AS invoice_date,
        CAST(strptime(pay_date, '%Y-%m-%d') AS DATE) AS pay_date
    FROM (SELECT DISTINCT vendor_number, po_number, po_date, invoice_date, pay_date FROM invoices)
    WHERE vendor_number IN (SELECT vendor_id FROM vendors)
),
purchases AS (
    SELECT
        row_number() OVER (ORDER BY po_number NULLS LAST, vendor_id NULLS LAST, po_date NULLS LAST,
                                    invoice_date NULLS LAST, pay_date NULLS LAST) AS purchase_id,
        vendor_id, po_number, po_date, invoice_date, pay_date
    FROM purchase_headers
),
receipts AS (
    SELECT
        l.line_no,
        h.purchase_id,
        CAST(l.store AS INTEGER) AS store_id,
        CAST(l.brand AS INTEGER) AS product_id,
        CAST(l.quantity AS INTEGER) AS quantity,
        l.purchase_price,
        l.dollars AS total_amount,
        CAST(strptime(l.receiving_date, '%Y-%m-%d') AS DATE) AS receiving_date,
        h.vendor_id,
        h.po_date
    FROM purchase_lines l
    JOIN purchases h ON l.po_number IS NOT DISTINCT FROM h.po_number
    WHERE l.store IN (SELECT store_id FROM stores)
      AND l.brand IN (SELECT product_id FROM products)
),
purchase_items AS (
    SELECT
        row_number() OVER (ORDER BY line_no, purchase_id) AS purchase_item_id,
        purchase_id, store_id, product_id, quantity, purchase_price, total_amount, receiving_date
    FROM receipts
),
sales AS (
    SELECT
        row_number() OVER (ORDER BY line_no) AS sales_id,
        CAST(store AS INTEGER) AS store_id,
        CAST(brand AS INTEGER) AS product_id,
        CASE WHEN regexp_full_match(sales_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(sales_date, '%m/%d/%Y') AS DATE) END AS sales_date,
        CAST(sales_quantity AS INTEGER) AS quantity,
        sales_price,
        sales_dollars AS total_amount,
        excise_tax
    FROM daily_sales
)
