-- with: enriched
-- Sales per month and category.
SELECT year, month, strftime(transaction_datetime, '%Y-%m') AS year_month, category, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold
FROM enriched
GROUP BY ALL
