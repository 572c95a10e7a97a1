-- with: enriched
-- Each region's share of its year's sales.
SELECT year, region, CAST(c AS DOUBLE) / 100 AS total_sales,
       CAST(c AS DOUBLE) * 100 / nullif(CAST(sum(c) OVER (PARTITION BY year) AS DOUBLE), 0) AS share_pct
FROM (
    SELECT year, region, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c
    FROM enriched GROUP BY ALL
)
