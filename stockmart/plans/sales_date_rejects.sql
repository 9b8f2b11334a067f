-- Sales lines whose date is not a valid month/day/year date.
SELECT line_no, store, brand, sales_date AS sales_date_text
FROM daily_sales
WHERE NOT coalesce(regexp_full_match(sales_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(sales_date, '%m/%d/%Y') IS NOT NULL, false)
