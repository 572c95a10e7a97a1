-- with: sales_yearly, sales_monthly, sales_daily
-- Daily sales in the latest month of the latest year.
SELECT date, total_sales FROM sales_daily WHERE year = (SELECT max(year) FROM sales_yearly) AND month = (SELECT max(month) FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly))
