-- with: enriched
-- Units and sales per category, year and gross-price band.
WITH bands AS (
    SELECT year, category,
           CASE WHEN price_incl_vat IS NULL THEN 'unknown' WHEN price_incl_vat < 2 THEN 'under 2'
                WHEN price_incl_vat < 5 THEN '2 to under 5' WHEN price_incl_vat < 10 THEN '5 to under 10'
                ELSE '10 and over' END AS price_band,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c
    FROM enriched GROUP BY ALL
)
SELECT year, category, price_band, total_units_sold, CAST(c AS DOUBLE) / 100 AS total_sales,
       CAST(c AS DOUBLE) / nullif(CAST(sum(c) OVER (PARTITION BY year, category) AS DOUBLE), 0) AS sales_share
FROM bands
