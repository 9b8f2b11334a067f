-- Excise tax, units and revenue per month and classification (appended to base_tables.sql).
SELECT date_trunc('month', s.sales_date)::DATE AS month, p.classification,
       count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS units,
       sum(s.total_amount) AS revenue, sum(s.excise_tax) AS excise_tax
FROM sales s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2
