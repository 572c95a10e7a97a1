-- with: sales_daily
-- Day with the lowest sales among days with lines.
SELECT date, total_sales FROM sales_daily ORDER BY total_sales ASC, date LIMIT 1
