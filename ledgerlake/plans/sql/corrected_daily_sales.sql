-- with: enriched
-- Daily sales of the line of each transaction that was received last.
WITH latest AS (
    SELECT transaction_id, received_at, transaction_datetime, store_id, product_id, quantity, discount_percent
    FROM pos_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC,
        transaction_datetime DESC, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC NULLS LAST, discount_percent DESC NULLS LAST) = 1
),
counting AS (
    SELECT CAST(l.transaction_datetime AS DATE) AS date, CAST(round_even(e.total_amount * 100, 0) AS BIGINT) AS cents
    FROM latest l JOIN (
        SELECT DISTINCT transaction_id, received_at, transaction_datetime, store_id, product_id, quantity, discount_percent, total_amount
        FROM enriched
    ) e ON e.transaction_id = l.transaction_id AND e.received_at = l.received_at
       AND e.transaction_datetime = l.transaction_datetime AND e.store_id = l.store_id AND e.product_id = l.product_id
       AND e.quantity IS NOT DISTINCT FROM l.quantity AND e.discount_percent IS NOT DISTINCT FROM l.discount_percent
)
SELECT date, CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS total_sales, count(*) AS num_transactions,
       CAST(sum(cents) AS DOUBLE) / 100 / count(cents) AS avg_transaction_value
FROM counting GROUP BY date
