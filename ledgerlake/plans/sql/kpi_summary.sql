-- with: sales_yearly
-- KPI tiles for the latest year, from the yearly table.
SELECT CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
       CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS total_transactions,
       coalesce((CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100) / nullif(sum(num_transactions), 0), 0.0) AS avg_value,
       count(DISTINCT year) AS num_years
FROM sales_yearly
WHERE year = (SELECT max(year) FROM sales_yearly)
