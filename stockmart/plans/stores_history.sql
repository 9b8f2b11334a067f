-- Store history over the opening (2016-01-01) and closing (2016-12-31) counts,
-- as a single pass over both runs' stores.
WITH runs AS (
    SELECT CAST(store AS INTEGER) AS store_id,
           regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS city,
           TIMESTAMP '2016-01-01 00:00:00' AS run_time
    FROM (SELECT DISTINCT store, city FROM opening_stock)
    UNION ALL
    SELECT CAST(store AS INTEGER),
           regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
           TIMESTAMP '2016-12-31 00:00:00'
    FROM (SELECT DISTINCT store, city FROM closing_stock)
), flagged AS (
    SELECT *, row_number() OVER w = 1 OR lag(city) OVER w IS DISTINCT FROM city AS is_start
    FROM runs WINDOW w AS (PARTITION BY store_id ORDER BY run_time)
), stores_history AS (
    SELECT store_id, city,
           md5(CAST(store_id AS VARCHAR) || '|' || strftime(run_time, '%Y-%m-%d %H:%M:%S')) AS scd_id,
           run_time AS updated_at, run_time AS valid_from,
           lead(run_time) OVER (PARTITION BY store_id ORDER BY run_time) AS valid_to
    FROM flagged WHERE is_start
)
