-- Brands listed more than once within one extract.
SELECT extract_date, brand, count(*) AS listings, min(line_no) AS kept_line_no,
       count(DISTINCT description) AS distinct_descriptions
FROM price_list GROUP BY extract_date, brand HAVING count(*) > 1
