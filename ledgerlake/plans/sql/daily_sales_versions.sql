-- with: enriched
-- For every sales date and every day on which one of its lines came to count or was replaced:
-- the sum over the lines that counted at the end of that day.
WITH last_of_day AS (
    SELECT transaction_id, CAST(received_at AS DATE) AS day, received_at, transaction_datetime, store_id, product_id, quantity, discount_percent
    FROM pos_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id, CAST(received_at AS DATE) ORDER BY received_at DESC,
        transaction_datetime DESC, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC NULLS LAST, discount_percent DESC NULLS LAST) = 1
),
spans AS (
    SELECT *, lead(day) OVER (PARTITION BY transaction_id ORDER BY day) AS until FROM last_of_day
),
priced AS (
    SELECT CAST(s.transaction_datetime AS DATE) AS date, s.day, s.until,
           CAST(coalesce(round_even(e.total_amount * 100, 0), 0) AS BIGINT) AS cents
    FROM spans s JOIN (
        SELECT DISTINCT transaction_id, received_at, transaction_datetime, store_id, product_id, quantity, discount_percent, total_amount
        FROM enriched
    ) e ON e.transaction_id = s.transaction_id AND e.received_at = s.received_at
       AND e.transaction_datetime = s.transaction_datetime AND e.store_id = s.store_id AND e.product_id = s.product_id
       AND e.quantity IS NOT DISTINCT FROM s.quantity AND e.discount_percent IS NOT DISTINCT FROM s.discount_percent
),
moments AS (
    SELECT date, day FROM priced UNION SELECT date, until FROM priced WHERE until IS NOT NULL
),
figures AS (
    SELECT m.date, m.day, CAST(coalesce(sum(p.cents), 0) AS BIGINT) AS cents, count(p.cents) AS n
    FROM moments m LEFT JOIN priced p ON p.date = m.date AND p.day <= m.day AND (p.until IS NULL OR p.until > m.day)
    GROUP BY ALL
),
changed AS (
    SELECT * FROM figures
    WINDOW w AS (PARTITION BY date ORDER BY day)
    QUALIFY lag(n) OVER w IS NULL OR lag(n) OVER w <> n OR lag(cents) OVER w <> cents
)
SELECT date, day AS known_from, CAST(lead(day) OVER (PARTITION BY date ORDER BY day) - INTERVAL 1 DAY AS DATE) AS known_until,
       CAST(cents AS DOUBLE) / 100 AS total_sales, n AS num_lines
FROM changed
