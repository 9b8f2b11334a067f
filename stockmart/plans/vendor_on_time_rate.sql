-- Received lines per vendor, early, on time (0 to 7 days) and late (appended to base_tables.sql).
, leads AS (
    SELECT vendor_id, date_diff('day', po_date, receiving_date) AS lead FROM receipts
    WHERE receiving_date IS NOT NULL
)
SELECT vendor_id, count(*) AS lines,
       count(*) FILTER (WHERE lead < 0) AS early_lines,
       count(*) FILTER (WHERE lead BETWEEN 0 AND 7) AS on_time_lines,
       count(*) FILTER (WHERE lead > 7) AS late_lines,
       (count(*) FILTER (WHERE lead BETWEEN 0 AND 7)) / count(*) AS on_time_rate
FROM leads GROUP BY vendor_id
