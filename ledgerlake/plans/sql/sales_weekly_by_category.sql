-- with: enriched
-- Sales per calendar-year week and category.
SELECT year AS iso_year, CAST(weekofyear(transaction_datetime) AS INTEGER) AS iso_week, category, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold
FROM enriched
GROUP BY ALL
