-- Every till line with its discount band; first matching band wins.
SELECT *, CASE WHEN discount_percent = 0 THEN 'No Discount'
               WHEN discount_percent <= 0.10 THEN '1-10%'
               WHEN discount_percent <= 0.20 THEN '11-20%'
               WHEN discount_percent <= 0.30 THEN '21-30%'
               ELSE '30%+' END AS discount_bucket
FROM pos_transactions
