-- with: sales_daily
-- Mean daily sales over days with lines.
SELECT (CAST(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)) AS DOUBLE) / 100) / nullif(count(*), 0) AS avg_daily
FROM sales_daily
