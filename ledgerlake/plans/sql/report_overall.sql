-- with: sales_by_region
-- Headline figures of the summary report.
SELECT CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
       CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS total_transactions,
       (CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100) / nullif(coalesce(sum(num_transactions), 0), 0) AS avg_transaction,
       count(*) AS num_regions,
       CAST(coalesce(sum(num_stores), 0) AS BIGINT) AS num_stores
FROM sales_by_region
