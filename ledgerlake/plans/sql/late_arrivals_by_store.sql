-- Per store: lines, late lines (more than one calendar day), late share, longest delay.
SELECT store_id, count(*) AS num_lines,
       count(*) FILTER (WHERE delay > 1) AS late_lines,
       CAST(count(*) FILTER (WHERE delay > 1) AS DOUBLE) * 100 / count(*) AS late_pct,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
    SELECT store_id,
           date_diff('day', CAST(transaction_datetime AS DATE), CAST(received_at AS DATE)) AS delay
    FROM pos_transactions
)
GROUP BY store_id
