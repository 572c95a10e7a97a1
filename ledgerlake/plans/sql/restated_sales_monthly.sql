-- with: enriched
-- Monthly sales as reported and with each transaction's latest delivery only. The latest
-- line is chosen among all landed lines, also those without a master row.
WITH latest AS (
    SELECT transaction_id, received_at, transaction_datetime, store_id, product_id, quantity, discount_percent
    FROM pos_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC NULLS LAST,
        transaction_datetime DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC NULLS LAST, discount_percent DESC NULLS LAST) = 1
),
priced AS (
    SELECT DISTINCT ON (e.transaction_id) e.year, e.month, e.total_amount
    FROM enriched e JOIN latest l ON e.transaction_id = l.transaction_id
     AND e.received_at IS NOT DISTINCT FROM l.received_at AND e.transaction_datetime = l.transaction_datetime
     AND e.store_id = l.store_id AND e.product_id = l.product_id AND e.quantity IS NOT DISTINCT FROM l.quantity
     AND e.discount_percent IS NOT DISTINCT FROM l.discount_percent
),
reported AS (SELECT year, month, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c, count(*) AS n FROM enriched GROUP BY ALL),
restated AS (SELECT year, month, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c, count(*) AS n FROM priced GROUP BY ALL)
SELECT year, month, CAST(a.c AS DOUBLE) / 100 AS reported_sales, CAST(coalesce(b.c, 0) AS DOUBLE) / 100 AS restated_sales,
       CAST(a.c - coalesce(b.c, 0) AS DOUBLE) / 100 AS overstatement, a.n AS reported_lines, coalesce(b.n, 0) AS restated_lines
FROM reported a LEFT JOIN restated b USING (year, month)
