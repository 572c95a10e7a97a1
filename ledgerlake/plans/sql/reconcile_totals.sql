-- with: enriched, sales_yearly, sales_monthly, sales_weekly, sales_daily, sales_by_region, hourly_sales, discount_analysis, sales_yearly_by_region, sales_yearly_by_category, sales_yearly_top_products, sales_monthly_by_region, sales_monthly_by_category, sales_monthly_top_products, sales_weekly_by_region, sales_weekly_by_category, sales_weekly_top_products, sales_daily_by_region, sales_daily_by_category, sales_daily_top_products
-- Every aggregate table's total against the enriched table's total.
WITH totals AS (
    SELECT 'sales_yearly' AS table_name, sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS c FROM sales_yearly
    UNION ALL SELECT 'sales_monthly', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_monthly
    UNION ALL SELECT 'sales_weekly', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_weekly
    UNION ALL SELECT 'sales_daily', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_daily
    UNION ALL SELECT 'sales_by_region', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_by_region
    UNION ALL SELECT 'hourly_sales', sum(CAST(round_even(sales * 100, 0) AS BIGINT)) FROM hourly_sales
    UNION ALL SELECT 'discount_analysis', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM discount_analysis
    UNION ALL SELECT 'sales_yearly_by_region', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_yearly_by_region
    UNION ALL SELECT 'sales_yearly_by_category', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_yearly_by_category
    UNION ALL SELECT 'sales_yearly_top_products', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_yearly_top_products
    UNION ALL SELECT 'sales_monthly_by_region', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_monthly_by_region
    UNION ALL SELECT 'sales_monthly_by_category', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_monthly_by_category
    UNION ALL SELECT 'sales_monthly_top_products', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_monthly_top_products
    UNION ALL SELECT 'sales_weekly_by_region', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_weekly_by_region
    UNION ALL SELECT 'sales_weekly_by_category', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_weekly_by_category
    UNION ALL SELECT 'sales_weekly_top_products', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_weekly_top_products
    UNION ALL SELECT 'sales_daily_by_region', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_daily_by_region
    UNION ALL SELECT 'sales_daily_by_category', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_daily_by_category
    UNION ALL SELECT 'sales_daily_top_products', sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) FROM sales_daily_top_products
),
silver AS (SELECT coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS c FROM enriched)
SELECT table_name, CAST(coalesce(t.c, 0) AS DOUBLE) / 100 AS table_total, CAST(s.c AS DOUBLE) / 100 AS silver_total,
       coalesce(t.c, 0) = s.c AS matches
FROM totals t, silver s
