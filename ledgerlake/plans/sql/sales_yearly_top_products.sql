-- with: enriched
-- Sales per year and product, every product kept.
SELECT year, product_id, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold, count(*) AS num_transactions
FROM enriched
GROUP BY ALL
