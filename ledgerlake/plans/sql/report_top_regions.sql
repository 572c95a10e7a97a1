-- with: sales_by_region
-- Five regions with the highest sales and their share of all sales.
SELECT region, total_sales,
       total_sales * 100 / nullif(
           (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_by_region), 0
       ) AS pct
FROM sales_by_region
ORDER BY total_sales DESC, region NULLS FIRST
LIMIT 5
