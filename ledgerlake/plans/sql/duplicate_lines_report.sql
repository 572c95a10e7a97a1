-- Transaction ids landed more than once: rows, distinct versions and variants.
SELECT transaction_id, count(*) AS num_rows,
       count(DISTINCT (transaction_id, store_id, product_id, transaction_datetime, quantity,
                       discount_percent, payment_method, received_at)) AS num_versions,
       count(DISTINCT (transaction_id, store_id, product_id, transaction_datetime, quantity,
                       discount_percent, payment_method)) AS num_variants,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM pos_transactions
GROUP BY transaction_id
HAVING count(*) > 1
