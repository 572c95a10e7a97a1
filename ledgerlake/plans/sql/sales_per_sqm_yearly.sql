-- with: enriched, silver_stores
-- Sales per square metre of each store and year, ranked within the region.
WITH sales AS (
    SELECT year, store_id, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c FROM enriched GROUP BY ALL
),
sized AS (
    SELECT year, s.store_id, region, store_size_sqm, CAST(c AS DOUBLE) / 100 AS total_sales,
           CASE WHEN store_size_sqm > 0 THEN CAST(c AS DOUBLE) / 100 / store_size_sqm END AS sales_per_sqm
    FROM sales s JOIN silver_stores USING (store_id)
)
SELECT *, CASE WHEN sales_per_sqm IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY year, region ORDER BY sales_per_sqm DESC NULLS LAST) AS INTEGER) END AS region_rank
FROM sized
