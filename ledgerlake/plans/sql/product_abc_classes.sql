-- with: enriched
-- Products of each year in classes A, B and C by the share of sales reached before them.
WITH sales AS (
    SELECT year, product_id, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c FROM enriched GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER w AS r, sum(greatest(c, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
           sum(greatest(c, 0)) OVER (PARTITION BY year) AS everything
    FROM sales WINDOW w AS (PARTITION BY year ORDER BY c DESC, product_id)
)
SELECT year, product_id, CAST(c AS DOUBLE) / 100 AS total_sales, CAST(r AS INTEGER) AS sales_rank,
       CAST(reached AS DOUBLE) / nullif(CAST(everything AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN (reached - greatest(c, 0)) * 100 < everything * 80 THEN 'A'
            WHEN (reached - greatest(c, 0)) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
