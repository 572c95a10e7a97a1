-- with: enriched
-- Sales per day and region.
SELECT year, month, CAST(transaction_datetime AS DATE) AS date, region, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions
FROM enriched
GROUP BY ALL
