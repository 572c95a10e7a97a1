-- with: sales_yearly, sales_monthly, sales_daily_by_category
-- Ten best-selling categories in the latest month of the latest year.
SELECT category, CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales FROM sales_daily_by_category WHERE year = (SELECT max(year) FROM sales_yearly) AND month = (SELECT max(month) FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly))
GROUP BY category ORDER BY total_sales DESC, category NULLS FIRST LIMIT 10
