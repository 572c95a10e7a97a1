-- Current state: the latest-arrived row of every transaction id.
SELECT transaction_id, store_id, product_id, transaction_datetime, quantity, discount_percent,
       payment_method, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_datetime DESC NULLS LAST, quantity DESC NULLS LAST,
                 discount_percent DESC NULLS LAST, payment_method DESC NULLS LAST
    ) AS rn
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL
)
WHERE rn = 1
