-- Staging view of purchase order headers (appended to base_tables.sql).
SELECT purchase_id, vendor_id, po_number, po_date, invoice_date, pay_date FROM purchases
