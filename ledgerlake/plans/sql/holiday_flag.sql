-- Every date with till lines, flagged as public holiday or not.
SELECT d AS date, ((month(d), day(d)) IN ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
           OR d IN (
               DATE '2020-04-10', DATE '2020-04-12', DATE '2020-04-13',
               DATE '2021-04-02', DATE '2021-04-04', DATE '2021-04-05',
               DATE '2022-04-15', DATE '2022-04-17', DATE '2022-04-18',
               DATE '2023-04-07', DATE '2023-04-09', DATE '2023-04-10',
               DATE '2024-03-29', DATE '2024-03-31', DATE '2024-04-01',
               DATE '2025-04-18', DATE '2025-04-20', DATE '2025-04-21')) AS is_holiday
FROM (SELECT DISTINCT CAST(transaction_datetime AS DATE) AS d FROM pos_transactions)
