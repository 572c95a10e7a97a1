-- with: enriched
-- Sales per month and region.
SELECT year, month, strftime(transaction_datetime, '%Y-%m') AS year_month, region, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions
FROM enriched
GROUP BY ALL
