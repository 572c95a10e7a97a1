-- with: enriched
-- Sales per calendar-year week and region.
SELECT year AS iso_year, CAST(weekofyear(transaction_datetime) AS INTEGER) AS iso_week, region, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions
FROM enriched
GROUP BY ALL
