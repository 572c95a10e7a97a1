-- with: enriched, sales_yearly, sales_monthly, sales_weekly, sales_daily, sales_by_region, top_categories, hourly_sales, discount_analysis, sales_yearly_by_region, sales_yearly_by_category, sales_yearly_top_products, sales_monthly_by_region, sales_monthly_by_category, sales_monthly_top_products, sales_weekly_by_region, sales_weekly_by_category, sales_weekly_top_products, sales_daily_by_region, sales_daily_by_category, sales_daily_top_products, silver_stores, silver_products
-- Rows written per table, with the sales summaries of the first eight aggregates.
SELECT 'bronze' AS layer, 'bronze_stores' AS table_name, (SELECT count(*) FROM stores) AS num_rows, CAST(NULL AS DOUBLE) AS total_sales, CAST(NULL AS DOUBLE) AS avg_daily_sales
UNION ALL SELECT 'bronze', 'bronze_products', (SELECT count(*) FROM products), NULL, NULL
UNION ALL SELECT 'bronze', 'bronze_transactions', (SELECT count(*) FROM pos_transactions), NULL, NULL
UNION ALL SELECT 'silver', 'silver_stores', (SELECT count(*) FROM silver_stores), NULL, NULL
UNION ALL SELECT 'silver', 'silver_products', (SELECT count(*) FROM silver_products), NULL, NULL
UNION ALL SELECT 'silver', 'silver_transactions', (SELECT count(*) FROM enriched), NULL, NULL
UNION ALL SELECT 'gold', 'sales_yearly', (SELECT count(*) FROM sales_yearly), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_yearly), NULL
UNION ALL SELECT 'gold', 'sales_monthly', (SELECT count(*) FROM sales_monthly), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_monthly), NULL
UNION ALL SELECT 'gold', 'sales_weekly', (SELECT count(*) FROM sales_weekly), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_weekly), NULL
UNION ALL SELECT 'gold', 'sales_daily', (SELECT count(*) FROM sales_daily), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_daily), (SELECT (CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100) / count(*) FROM sales_daily)
UNION ALL SELECT 'gold', 'sales_by_region', (SELECT count(*) FROM sales_by_region), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM sales_by_region), NULL
UNION ALL SELECT 'gold', 'top_categories', (SELECT count(*) FROM top_categories), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM top_categories), NULL
UNION ALL SELECT 'gold', 'hourly_sales', (SELECT count(*) FROM hourly_sales), (SELECT CAST(sum(CAST(round_even(sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM hourly_sales), NULL
UNION ALL SELECT 'gold', 'discount_analysis', (SELECT count(*) FROM discount_analysis), (SELECT CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100 FROM discount_analysis), NULL
UNION ALL SELECT 'gold', 'sales_yearly_by_region', (SELECT count(*) FROM sales_yearly_by_region), NULL, NULL
UNION ALL SELECT 'gold', 'sales_yearly_by_category', (SELECT count(*) FROM sales_yearly_by_category), NULL, NULL
UNION ALL SELECT 'gold', 'sales_yearly_top_products', (SELECT count(*) FROM sales_yearly_top_products), NULL, NULL
UNION ALL SELECT 'gold', 'sales_monthly_by_region', (SELECT count(*) FROM sales_monthly_by_region), NULL, NULL
UNION ALL SELECT 'gold', 'sales_monthly_by_category', (SELECT count(*) FROM sales_monthly_by_category), NULL, NULL
UNION ALL SELECT 'gold', 'sales_monthly_top_products', (SELECT count(*) FROM sales_monthly_top_products), NULL, NULL
UNION ALL SELECT 'gold', 'sales_weekly_by_region', (SELECT count(*) FROM sales_weekly_by_region), NULL, NULL
UNION ALL SELECT 'gold', 'sales_weekly_by_category', (SELECT count(*) FROM sales_weekly_by_category), NULL, NULL
UNION ALL SELECT 'gold', 'sales_weekly_top_products', (SELECT count(*) FROM sales_weekly_top_products), NULL, NULL
UNION ALL SELECT 'gold', 'sales_daily_by_region', (SELECT count(*) FROM sales_daily_by_region), NULL, NULL
UNION ALL SELECT 'gold', 'sales_daily_by_category', (SELECT count(*) FROM sales_daily_by_category), NULL, NULL
UNION ALL SELECT 'gold', 'sales_daily_top_products', (SELECT count(*) FROM sales_daily_top_products), NULL, NULL
