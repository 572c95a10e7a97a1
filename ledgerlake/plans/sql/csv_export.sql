-- with: sales_by_region, top_categories, sales_daily
-- One row per exported file with its number of data lines.
SELECT 'sales_by_region' AS table_name, count(*) AS num_rows FROM sales_by_region
UNION ALL SELECT 'top_categories', count(*) FROM top_categories
UNION ALL SELECT 'sales_daily', count(*) FROM sales_daily
