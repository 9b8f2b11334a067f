-- Units and spend per vendor and month of order (appended to base_tables.sql).
SELECT h.vendor_id, date_trunc('month', h.po_date)::DATE AS month,
       CAST(sum(i.quantity) AS BIGINT) AS units, sum(i.total_amount) AS spend,
       count(*) AS lines, count(DISTINCT i.product_id) AS products
FROM purchase_items i JOIN purchases h ON i.purchase_id = h.purchase_id
GROUP BY 1, 2
