-- Units, revenue and excise tax per store and day (appended to base_tables.sql).
SELECT store_id, sales_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(total_amount) AS revenue, sum(excise_tax) AS excise_tax
FROM sales GROUP BY store_id, sales_date
