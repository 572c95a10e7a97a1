-- Till-line count split over its years with multipliers 1 + 0.15 i; the last year takes the rest.
WITH years AS (
    SELECT CAST(y AS INTEGER) AS year, 1.0 + (y - min(y) OVER ()) * 0.15 AS multiplier
    FROM (SELECT unnest(generate_series(year(lo), year(hi))) AS y FROM (SELECT min(CAST(transaction_datetime AS DATE)) AS lo, max(CAST(transaction_datetime AS DATE)) AS hi FROM pos_transactions))
),
n AS (SELECT count(*) AS n FROM pos_transactions),
base AS (
    SELECT year, CAST(multiplier AS DOUBLE) AS multiplier,
           CAST(floor((SELECT n FROM n) * (CAST(multiplier AS DOUBLE) / (SELECT sum(CAST(multiplier AS DOUBLE)) FROM years))) AS BIGINT) AS q
    FROM years
)
SELECT year, multiplier,
       CASE WHEN year = (SELECT max(year) FROM base) THEN q + (SELECT n FROM n) - (SELECT sum(q) FROM base) ELSE q END AS quota
FROM base
