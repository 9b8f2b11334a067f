-- Mean days to invoice and to pay per vendor (appended to base_tables.sql).
SELECT vendor_id, count(*) AS orders,
       avg(date_diff('day', po_date, invoice_date)) AS avg_days_to_invoice,
       avg(date_diff('day', invoice_date, pay_date)) AS avg_days_to_pay
FROM purchases GROUP BY vendor_id
