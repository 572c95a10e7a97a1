-- with: sales_yearly
SELECT year, total_sales FROM sales_yearly
