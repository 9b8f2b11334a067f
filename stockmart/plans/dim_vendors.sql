-- Vendors numbered by vendor_id with two empty attributes (appended to base_tables.sql).
SELECT row_number() OVER (ORDER BY vendor_id) AS vendor_key, vendor_id, vendor_name,
       CAST(NULL AS VARCHAR) AS vendor_contact, CAST(NULL AS VARCHAR) AS vendor_address
FROM vendors
