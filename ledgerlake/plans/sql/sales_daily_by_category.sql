-- with: enriched
-- Sales per day and category.
SELECT year, month, CAST(transaction_datetime AS DATE) AS date, category, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold
FROM enriched
GROUP BY ALL
