-- with: enriched
-- All-time sales per region.
SELECT region, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions, CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 / count(total_amount) AS avg_transaction_value, count(DISTINCT store_id) AS num_stores
FROM enriched
GROUP BY ALL
