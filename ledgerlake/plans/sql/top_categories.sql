-- with: enriched
-- The ten categories with the highest all-time sales.
SELECT category, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold, CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 / count(total_amount) AS avg_transaction_value
FROM enriched
GROUP BY ALL
ORDER BY total_sales DESC, category NULLS FIRST
LIMIT 10
