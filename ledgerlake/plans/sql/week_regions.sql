-- with: sales_yearly, sales_weekly, sales_daily_by_region
-- Sales per region in the latest ISO week of the latest year.
SELECT region, CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales FROM sales_daily_by_region WHERE isoyear(date) = (SELECT max(year) FROM sales_yearly) AND weekofyear(date) = (SELECT max(iso_week) FROM sales_weekly WHERE iso_year = (SELECT max(year) FROM sales_yearly)) GROUP BY region
