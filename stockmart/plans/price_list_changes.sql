-- Brands added, removed or changed between consecutive extracts.
WITH firsts AS (
    SELECT * FROM price_list
    QUALIFY row_number() OVER (PARTITION BY extract_date, brand ORDER BY line_no) = 1
), days AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_date
    FROM (SELECT DISTINCT extract_date FROM price_list)
), n AS (
    SELECT d.extract_date AS day, f.* FROM firsts f JOIN days d ON f.extract_date = d.extract_date
    WHERE d.prev_date IS NOT NULL
), o AS (
    SELECT d.extract_date AS day, f.* FROM firsts f JOIN days d ON f.extract_date = d.prev_date
), j AS (
    SELECT coalesce(n.day, o.day) AS extract_date, coalesce(n.brand, o.brand) AS brand,
           n.brand IS NOT NULL AS in_new, o.brand IS NOT NULL AS in_old,
           list_filter([
               CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END,
               CASE WHEN n.price IS DISTINCT FROM o.price THEN 'price' END,
               CASE WHEN n.size IS DISTINCT FROM o.size THEN 'size' END,
               CASE WHEN n.volume IS DISTINCT FROM o.volume THEN 'volume' END,
               CASE WHEN n.classification IS DISTINCT FROM o.classification THEN 'classification' END,
               CASE WHEN n.purchase_price IS DISTINCT FROM o.purchase_price THEN 'purchase_price' END,
               CASE WHEN n.vendor_number IS DISTINCT FROM o.vendor_number THEN 'vendor_number' END,
               CASE WHEN n.vendor_name IS DISTINCT FROM o.vendor_name THEN 'vendor_name' END
           ], lambda x: x IS NOT NULL) AS diffs
    FROM n FULL OUTER JOIN o ON n.day = o.day AND n.brand = o.brand
)
SELECT extract_date, brand,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diffs) > 0
