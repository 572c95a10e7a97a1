-- with: sales_yearly
-- Years for the year selector.
SELECT DISTINCT year, year = (SELECT max(year) FROM sales_yearly) AS is_latest FROM sales_yearly
