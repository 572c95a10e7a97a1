-- Every till line with year, month, ISO weekday and hour.
SELECT *, CAST(year(transaction_datetime) AS INTEGER) AS year, CAST(month(transaction_datetime) AS INTEGER) AS month,
       CAST(isodow(transaction_datetime) AS INTEGER) AS weekday, CAST(hour(transaction_datetime) AS INTEGER) AS hour
FROM pos_transactions
