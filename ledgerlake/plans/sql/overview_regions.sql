-- with: sales_by_region
SELECT region, total_sales FROM sales_by_region
