-- with: sales_yearly, sales_monthly
-- Monthly sales of the latest year.
SELECT year_month, total_sales FROM sales_monthly WHERE year = (SELECT max(year) FROM sales_yearly)
