-- with: enriched
-- Sales by year, region and category with subtotals and a grand total.
SELECT year, region, category,
       CAST(CASE grouping(year, region, category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
       count(*) AS num_transactions
FROM enriched
GROUP BY ROLLUP (year, region, category)
