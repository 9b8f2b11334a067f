-- Year-end stock, one row per counted unit, matched with received units from the newest back.
WITH counted AS (
    SELECT store, brand, greatest(coalesce(max(on_hand), 0), 0) AS counted FROM closing_stock GROUP BY ALL
), units AS (
    SELECT store, brand, dollars / quantity AS unit_cost,
           row_number() OVER (PARTITION BY store, brand ORDER BY receiving_date DESC NULLS LAST, line_no DESC, u) AS place
    FROM purchase_lines, unnest(range(quantity)) AS t(u)
    WHERE quantity > 0 AND dollars IS NOT NULL AND (receiving_date IS NULL OR receiving_date <= '2016-12-31')
)
SELECT c.store AS store_id, c.brand AS product_id, c.counted, count(u.place) AS costed_units,
       coalesce(sum(u.unit_cost), 0) AS cost, c.counted - count(u.place) AS uncosted_units
FROM counted c LEFT JOIN units u ON u.store = c.store AND u.brand = c.brand AND u.place <= c.counted
GROUP BY c.store, c.brand, c.counted
