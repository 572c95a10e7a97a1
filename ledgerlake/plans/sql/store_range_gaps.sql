-- with: enriched
-- For every store, the ten best-selling products of the other stores in its region that it lacks.
WITH recent AS (
    SELECT store_id, region, product_id, CAST(round_even(total_amount * 100, 0) AS BIGINT) AS cents
    FROM enriched
    WHERE CAST(transaction_datetime AS DATE) > (SELECT CAST(max(transaction_datetime) AS DATE) - 365 FROM enriched)
)
SELECT store_id, CAST(gap_rank AS INTEGER) AS gap_rank, product_id, neighbour_sales, num_neighbours
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY neighbour_sales DESC, product_id) AS gap_rank
    FROM (
        SELECT s.store_id, n.product_id,
               CAST(coalesce(sum(n.cents), 0) AS DOUBLE) / 100 AS neighbour_sales,
               count(DISTINCT n.store_id) AS num_neighbours
        FROM (SELECT DISTINCT store_id, region FROM recent) s
        JOIN recent n ON n.region IS NOT DISTINCT FROM s.region AND n.store_id <> s.store_id
        WHERE NOT EXISTS (FROM recent o WHERE o.store_id = s.store_id AND o.product_id = n.product_id)
        GROUP BY ALL
    )
)
WHERE gap_rank <= 10
