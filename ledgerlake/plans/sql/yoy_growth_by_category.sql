-- with: enriched
-- Year-on-year sales growth per category (previous calendar year only).
WITH per_year AS (
    SELECT category, year, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS BIGINT) AS c
    FROM enriched GROUP BY ALL
)
SELECT cur.category, cur.year, CAST(cur.c AS DOUBLE) / 100 AS total_sales, CAST(p.c AS DOUBLE) / 100 AS prev_total_sales,
       CAST(cur.c - p.c AS DOUBLE) * 100 / nullif(CAST(p.c AS DOUBLE), 0) AS growth_pct
FROM per_year cur
LEFT JOIN per_year p ON cur.category IS NOT DISTINCT FROM p.category AND p.year = cur.year - 1
