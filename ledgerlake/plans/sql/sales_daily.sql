-- with: enriched
-- Daily sales, lines, mean line value and categories sold.
SELECT year, month, CAST(transaction_datetime AS DATE) AS date, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions, CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 / count(total_amount) AS avg_transaction_value, count(DISTINCT category) + CAST(bool_or(category IS NULL) AS BIGINT) AS num_categories
FROM enriched
GROUP BY ALL
