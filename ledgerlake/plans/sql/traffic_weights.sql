-- with: hourly_calendar
-- Expected share of a year's traffic per hour.
WITH raw AS (
    SELECT hour_start, year, is_holiday,
           CASE WHEN is_holiday THEN CAST(0.1 AS DOUBLE)
                ELSE CAST(CASE WHEN is_weekend THEN
                          CASE WHEN hour <= 7 THEN 0.05 WHEN hour <= 9 THEN 0.3 WHEN hour <= 11 THEN 0.7
                               WHEN hour <= 15 THEN 1.0 WHEN hour <= 17 THEN 0.8 WHEN hour <= 19 THEN 0.5
                               ELSE 0.1 END
                      ELSE
                          CASE WHEN hour <= 6 THEN 0.05 WHEN hour <= 8 THEN 0.5 WHEN hour <= 10 THEN 0.6
                               WHEN hour <= 13 THEN 0.8 WHEN hour <= 16 THEN 0.9 WHEN hour <= 18 THEN 1.0
                               WHEN hour <= 20 THEN 0.6 ELSE 0.1 END
                      END AS DOUBLE) * CAST(1.0 AS DOUBLE)
                     * CAST([0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.10, 1.05, 1.10, 1.20, 1.40] AS DOUBLE[])[month]
           END AS raw_weight
    FROM (SELECT *, ((month(date), day(date)) IN ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
           OR date IN (
               DATE '2020-04-10', DATE '2020-04-12', DATE '2020-04-13',
               DATE '2021-04-02', DATE '2021-04-04', DATE '2021-04-05',
               DATE '2022-04-15', DATE '2022-04-17', DATE '2022-04-18',
               DATE '2023-04-07', DATE '2023-04-09', DATE '2023-04-10',
               DATE '2024-03-29', DATE '2024-03-31', DATE '2024-04-01',
               DATE '2025-04-18', DATE '2025-04-20', DATE '2025-04-21')) AS is_holiday FROM hourly_calendar)
)
SELECT hour_start, year, is_holiday, CAST(raw_weight AS DOUBLE) AS raw_weight,
       raw_weight / (CAST(sum(CAST(round_even(raw_weight * 1e9, 0) AS BIGINT)) OVER (PARTITION BY year) AS DOUBLE) / 1e9) AS weight
FROM raw
