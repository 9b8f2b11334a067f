-- Products ranked by revenue in one window over all of them (appended to base_tables.sql).
, revenues AS (
    SELECT product_id, coalesce(round(sum(CAST(total_amount AS DECIMAL(24, 6))), 2), 0) AS revenue
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
    SELECT *, greatest(revenue, 0) AS earned, sum(greatest(revenue, 0)) OVER () AS total,
           sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, product_id) AS upto
    FROM revenues
)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN earned <= 0 THEN 'C' WHEN (upto - earned) * 100 < total * 80 THEN 'A'
            WHEN (upto - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
