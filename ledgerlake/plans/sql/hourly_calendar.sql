-- Hourly calendar from the first to the last date of the till lines (end date: hour 0 only).
SELECT hour_start, CAST(hour_start AS DATE) AS date,
       CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month,
       CAST(hour(hour_start) AS INTEGER) AS hour, CAST(isodow(hour_start) AS INTEGER) AS weekday,
       isodow(hour_start) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT min(CAST(transaction_datetime AS DATE)) AS lo, max(CAST(transaction_datetime AS DATE)) AS hi FROM pos_transactions)
)
