-- Distinct days with a receipt or a sale (appended to base_tables.sql).
SELECT receiving_date AS activity_date FROM purchase_items
UNION
SELECT sales_date FROM sales
