-- The vendors base table as its load builds it (appended to base_tables.sql).
SELECT vendor_id, vendor_name FROM vendors
