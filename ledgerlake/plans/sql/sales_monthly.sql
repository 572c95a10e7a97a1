-- with: enriched
-- Monthly sales, lines and mean line value.
SELECT year, month, strftime(transaction_datetime, '%Y-%m') AS year_month, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions, CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 / count(total_amount) AS avg_transaction_value
FROM enriched
GROUP BY ALL
