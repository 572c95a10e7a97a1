-- with: enriched
-- Five busiest hours of the day by sales.
SELECT hour, sales, printf('%02d:00-%02d:00', hour, hour + 1) AS label
FROM (
    SELECT hour, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS sales
    FROM enriched GROUP BY hour
)
ORDER BY sales DESC, hour NULLS FIRST
LIMIT 5
