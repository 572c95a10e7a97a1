-- with: enriched
-- Lines, sales and share of the year's sales per folded payment method.
WITH folded AS (
    SELECT year, total_amount,
           coalesce(CASE lower(trim(payment_method))
                        WHEN 'girocard' THEN 'Girocard' WHEN 'ec' THEN 'Girocard' WHEN 'bar' THEN 'Bar'
                        WHEN 'kreditkarte' THEN 'Kreditkarte' WHEN 'mobil' THEN 'Mobil' END,
                    trim(payment_method)) AS payment_method
    FROM enriched
),
per_method AS (
    SELECT year, payment_method, count(*) AS num_transactions,
           CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c
    FROM folded GROUP BY ALL
)
SELECT year, payment_method, num_transactions, CAST(c AS DOUBLE) / 100 AS total_sales,
       CAST(c AS DOUBLE) * 100 / nullif(CAST(sum(c) OVER (PARTITION BY year) AS DOUBLE), 0) AS share_pct
FROM per_method
