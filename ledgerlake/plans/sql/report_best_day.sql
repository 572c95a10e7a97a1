-- with: sales_daily
-- Day with the highest sales.
SELECT date, total_sales FROM sales_daily ORDER BY total_sales DESC, date LIMIT 1
