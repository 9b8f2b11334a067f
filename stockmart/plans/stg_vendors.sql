-- Staging view of vendors (appended to base_tables.sql).
SELECT vendor_id, vendor_name FROM vendors
