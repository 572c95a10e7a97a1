-- with: sales_yearly, sales_weekly, sales_daily
-- The daily table in the latest ISO week of the latest year.
SELECT * FROM sales_daily
WHERE isoyear(date) = (SELECT max(year) FROM sales_yearly)
  AND weekofyear(date) = (SELECT max(iso_week) FROM sales_weekly WHERE iso_year = (SELECT max(year) FROM sales_yearly))
