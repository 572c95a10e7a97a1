-- with: sales_yearly, sales_yearly_by_region
-- Sales per region in the latest year.
SELECT region, CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales FROM sales_yearly_by_region WHERE year = (SELECT max(year) FROM sales_yearly) GROUP BY region
