-- with: enriched
-- Sales per year and category.
SELECT year, category, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold
FROM enriched
GROUP BY ALL
