-- with: enriched
-- Ten best-selling products of every month, ranked (ties by product id).
SELECT year, month, CAST(rank AS INTEGER) AS rank, product_id, total_sales, total_units_sold
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC, product_id) AS rank
    FROM (
        SELECT year, month, product_id, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_sales,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold
        FROM enriched GROUP BY ALL
    )
)
WHERE rank <= 10
