-- Year-end count against opening plus receipts minus sales (appended to base_tables.sql).
, pairs AS (
    SELECT store AS store_id, brand AS product_id FROM opening_stock
    UNION SELECT store, brand FROM closing_stock
    UNION SELECT store_id, product_id FROM purchase_items
    UNION SELECT store_id, product_id FROM sales
), o AS (SELECT store, brand, max(on_hand) AS c FROM opening_stock GROUP BY ALL),
   c AS (SELECT store, brand, max(on_hand) AS c FROM closing_stock GROUP BY ALL),
   r AS (SELECT store_id, product_id, sum(quantity) AS q FROM purchase_items GROUP BY ALL),
   s AS (SELECT store_id, product_id, sum(quantity) AS q FROM sales GROUP BY ALL)
SELECT p.store_id, p.product_id,
       CAST(coalesce(o.c, 0) AS BIGINT) AS opening,
       CAST(coalesce(r.q, 0) AS BIGINT) AS received,
       CAST(coalesce(s.q, 0) AS BIGINT) AS sold,
       CAST(coalesce(o.c, 0) + coalesce(r.q, 0) - coalesce(s.q, 0) AS BIGINT) AS expected,
       c.c AS counted,
       CAST(c.c - (coalesce(o.c, 0) + coalesce(r.q, 0) - coalesce(s.q, 0)) AS BIGINT) AS variance
FROM pairs p
LEFT JOIN o ON p.store_id IS NOT DISTINCT FROM o.store AND p.product_id IS NOT DISTINCT FROM o.brand
LEFT JOIN c ON p.store_id IS NOT DISTINCT FROM c.store AND p.product_id IS NOT DISTINCT FROM c.brand
LEFT JOIN r ON p.store_id IS NOT DISTINCT FROM r.store_id AND p.product_id IS NOT DISTINCT FROM r.product_id
LEFT JOIN s ON p.store_id IS NOT DISTINCT FROM s.store_id AND p.product_id IS NOT DISTINCT FROM s.product_id
