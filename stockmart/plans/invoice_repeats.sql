-- PO numbers with repeated or conflicting invoice headers.
SELECT po_number, count(*) AS row_count,
       count(DISTINCT (vendor_number, po_date, invoice_date, pay_date)) AS header_count
FROM invoices WHERE po_number IS NOT NULL
GROUP BY po_number HAVING count(*) > 1
