-- with: sales_daily
-- Average daily sales on public holidays against other days.
SELECT is_holiday, count(*) AS num_days, CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
       (CAST(coalesce(sum(CAST(round_even(total_sales * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100) / count(*) AS avg_daily_sales
FROM (
    SELECT total_sales,
           (month(date), day(date)) IN ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
           OR date IN (
               DATE '2020-04-10', DATE '2020-04-12', DATE '2020-04-13',
               DATE '2021-04-02', DATE '2021-04-04', DATE '2021-04-05',
               DATE '2022-04-15', DATE '2022-04-17', DATE '2022-04-18',
               DATE '2023-04-07', DATE '2023-04-09', DATE '2023-04-10',
               DATE '2024-03-29', DATE '2024-03-31', DATE '2024-04-01',
               DATE '2025-04-18', DATE '2025-04-20', DATE '2025-04-21'
           ) AS is_holiday
    FROM sales_daily
)
GROUP BY is_holiday
