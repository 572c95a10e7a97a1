-- with: sales_yearly, sales_monthly
-- Months of the latest year for the month selector.
SELECT DISTINCT month, monthname(make_date(2000, month, 1)) AS month_name, month = (SELECT max(month) FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly)) AS is_latest
FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly)
