-- Invoices whose units or dollars disagree with the order's purchase lines.
WITH inv AS (SELECT DISTINCT po_number, quantity, dollars FROM invoices WHERE po_number IS NOT NULL),
lines AS (SELECT po_number, sum(quantity) AS line_quantity, sum(dollars) AS line_dollars
          FROM purchase_lines WHERE po_number IS NOT NULL GROUP BY po_number)
SELECT i.po_number, i.quantity, i.dollars, CAST(l.line_quantity AS BIGINT) AS line_quantity, l.line_dollars
FROM inv i LEFT JOIN lines l ON i.po_number = l.po_number
WHERE l.line_quantity IS NULL
   OR i.quantity IS DISTINCT FROM l.line_quantity
   OR i.dollars IS NULL OR l.line_dollars IS NULL
   OR abs(i.dollars - l.line_dollars) > 0.01
