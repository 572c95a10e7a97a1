-- with: enriched
-- Per sales date: sales and the part landed more than one calendar day later.
WITH lines AS (
    SELECT CAST(transaction_datetime AS DATE) AS date, total_amount,
           date_diff('day', CAST(transaction_datetime AS DATE), CAST(received_at AS DATE)) > 1 AS late
    FROM enriched
),
per_day AS (
    SELECT date, count(*) AS num_transactions, count(*) FILTER (WHERE late) AS late_lines,
           CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c,
           CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) FILTER (WHERE late), 0) AS BIGINT) AS lc
    FROM lines GROUP BY date
)
SELECT date, num_transactions, late_lines, CAST(c AS DOUBLE) / 100 AS total_sales, CAST(lc AS DOUBLE) / 100 AS late_sales,
       CAST(lc AS DOUBLE) * 100 / nullif(CAST(c AS DOUBLE), 0) AS late_share_pct
FROM per_day
