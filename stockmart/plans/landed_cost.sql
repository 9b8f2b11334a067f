-- Freight spread line by line over each order's lines with dollars.
WITH freight AS (SELECT po_number, max(freight) AS freight FROM invoices GROUP BY po_number),
shares AS (
    SELECT l.brand, l.quantity, l.dollars,
           CASE WHEN l.dollars > 0 AND l.po_number IS NOT NULL THEN
                f.freight * l.dollars / sum(CASE WHEN l.dollars > 0 THEN l.dollars END) OVER (PARTITION BY l.po_number) END AS share
    FROM purchase_lines l LEFT JOIN freight f ON l.po_number = f.po_number
)
SELECT brand AS product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(dollars), 0) AS goods_cost,
       coalesce(sum(share), 0) AS freight,
       CASE WHEN sum(quantity) > 0 THEN (coalesce(sum(dollars), 0) + coalesce(sum(share), 0)) / sum(quantity) END AS landed_unit_cost
FROM shares GROUP BY brand
