-- Stores whose trimmed city differs between the two stock counts.
WITH o AS (
    SELECT DISTINCT CAST(store AS INTEGER) AS store_id,
           regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS city
    FROM (SELECT DISTINCT store, city FROM opening_stock)
), c AS (
    SELECT DISTINCT CAST(store AS INTEGER) AS store_id,
           regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS city
    FROM (SELECT DISTINCT store, city FROM closing_stock)
)
SELECT o.store_id, o.city AS opening_city, c.city AS closing_city
FROM o JOIN c ON o.store_id = c.store_id
WHERE o.city IS DISTINCT FROM c.city
