-- The purchases base table as its load builds it (appended to base_tables.sql).
SELECT purchase_id, vendor_id, po_number, po_date, invoice_date, pay_date FROM purchases
