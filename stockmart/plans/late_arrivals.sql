-- Lines that landed more than two days (UTC) after the day they describe.
WITH ev AS (
    SELECT 'daily_sales' AS source, line_no,
           CASE WHEN regexp_full_match(sales_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(sales_date, '%m/%d/%Y') AS DATE) END AS event_date,
           landed_at
    FROM daily_sales
    UNION ALL
    SELECT 'purchase_lines', line_no,
           CASE WHEN regexp_full_match(receiving_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(receiving_date, '%Y-%m-%d') AS DATE) END,
           landed_at
    FROM purchase_lines
)
SELECT source, line_no, event_date, landed_at,
       CAST(date_diff('day', event_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM ev
WHERE event_date IS NOT NULL AND date_diff('day', event_date, CAST(timezone('UTC', landed_at) AS DATE)) > 2
