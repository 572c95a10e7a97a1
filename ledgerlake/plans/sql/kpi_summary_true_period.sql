-- with: sales_yearly, sales_weekly, sales_daily
-- KPI tiles for the latest ISO week of the latest year, from the daily table.
SELECT CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
       CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS total_transactions,
       coalesce((CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100) / nullif(sum(num_transactions), 0), 0.0) AS avg_value,
       count(DISTINCT year) AS num_years
FROM sales_daily
WHERE isoyear(date) = (SELECT max(year) FROM sales_yearly) AND weekofyear(date) = (SELECT max(iso_week) FROM sales_weekly WHERE iso_year = (SELECT max(year) FROM sales_yearly))
