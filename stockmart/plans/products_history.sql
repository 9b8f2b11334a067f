-- Product history after one run per extract day, as a single pass: a version
-- starts on a product's first extract and wherever description, size or
-- volume differ from its previous extract.
WITH firsts AS (
    SELECT * FROM price_list
    QUALIFY row_number() OVER (PARTITION BY extract_date, brand ORDER BY line_no) = 1
), typed AS (
    SELECT
        extract_date,
        CAST(brand AS INTEGER) AS product_id,
        CASE WHEN description IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None', 'n/a', 'nan', '#N/A') THEN NULL ELSE description END AS description,
        CASE WHEN size IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None', 'n/a', 'nan', '#N/A') THEN NULL ELSE size END AS size,
        CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round_even(TRY_CAST(volume AS DECIMAL(38, 10)), 0) AS INTEGER) END AS volume,
        CASE WHEN regexp_full_match(classification, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round_even(TRY_CAST(classification AS DECIMAL(38, 10)), 0) AS INTEGER) END AS classification
    FROM firsts
), flagged AS (
    SELECT *,
           row_number() OVER w = 1
           OR lag({'d': description, 's': size, 'v': volume}) OVER w
              IS DISTINCT FROM {'d': description, 's': size, 'v': volume} AS is_start
    FROM typed
    WINDOW w AS (PARTITION BY product_id ORDER BY extract_date)
), products_history AS (
    SELECT product_id, description, size, volume, classification,
           md5(CAST(product_id AS VARCHAR) || '|' || strftime(CAST(extract_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')) AS scd_id,
           CAST(extract_date AS TIMESTAMP) AS updated_at,
           CAST(extract_date AS TIMESTAMP) AS valid_from,
           lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY product_id ORDER BY extract_date) AS valid_to
    FROM flagged WHERE is_start
), dim_product AS (
    SELECT md5(CAST(product_id AS VARCHAR) || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS product_key,
           product_id, description, size, volume,
           CASE WHEN volume < 500 THEN 'Small' WHEN volume BETWEEN 500 AND 1000 THEN 'Medium' ELSE 'Large' END AS size_category,
           valid_from, valid_to, valid_to IS NULL AS is_current
    FROM products_history
)
