-- with: enriched
-- Lines, sales and mean line value per discount band; first matching band wins.
SELECT CASE WHEN discount_percent = 0 THEN 'No Discount'
            WHEN discount_percent <= 0.10 THEN '1-10%'
            WHEN discount_percent <= 0.20 THEN '11-20%'
            WHEN discount_percent <= 0.30 THEN '21-30%'
            ELSE '30%+' END AS discount_bucket,
       count(*) AS num_transactions, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales, CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 / count(total_amount) AS avg_transaction_value
FROM enriched
GROUP BY ALL
