-- with: sales_daily
-- The daily table as loaded for the dashboard.
SELECT * FROM sales_daily
