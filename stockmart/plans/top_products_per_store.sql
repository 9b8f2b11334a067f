-- Ten products with the highest revenue per store (appended to base_tables.sql).
, pairs AS (
    SELECT store_id, product_id, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY store_id, product_id HAVING sum(total_amount) IS NOT NULL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank
    FROM pairs
)
SELECT store_id, rank, product_id, revenue, units FROM ranked WHERE rank <= 10
