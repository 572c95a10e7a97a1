-- with: sales_yearly, sales_weekly
-- Weeks of the latest year for the week selector.
SELECT DISTINCT iso_week, 'Week ' || iso_week AS label, iso_week = (SELECT max(iso_week) FROM sales_weekly WHERE iso_year = (SELECT max(year) FROM sales_yearly)) AS is_latest
FROM sales_weekly WHERE iso_year = (SELECT max(year) FROM sales_yearly)
