-- with: sales_yearly, sales_monthly, sales_daily_by_region
-- Sales per region in the latest month of the latest year.
SELECT region, CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales FROM sales_daily_by_region WHERE year = (SELECT max(year) FROM sales_yearly) AND month = (SELECT max(month) FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly)) GROUP BY region
