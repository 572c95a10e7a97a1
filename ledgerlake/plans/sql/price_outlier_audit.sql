-- with: enriched, silver_products
-- Products priced at ten times their category's median or more.
WITH grouped AS (
    SELECT product_id, category, unit_price, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS g
    FROM silver_products
),
medians AS (SELECT g, median(unit_price) AS median_price FROM grouped GROUP BY g),
sales AS (SELECT product_id, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c FROM enriched GROUP BY ALL)
SELECT p.product_id, category, unit_price, median_price, unit_price / median_price AS price_ratio,
       CAST(coalesce(c, 0) AS DOUBLE) / 100 AS total_sales,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST((SELECT sum(c) FROM sales) AS DOUBLE), 0) AS sales_share
FROM grouped p JOIN medians m ON p.g IS NOT DISTINCT FROM m.g LEFT JOIN sales s ON p.product_id = s.product_id
WHERE unit_price >= 10 * median_price
