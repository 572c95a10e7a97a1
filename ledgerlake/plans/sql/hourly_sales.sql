-- with: enriched
-- Sales by weekday and hour of day.
SELECT weekday, hour, CAST(coalesce(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 AS sales
FROM enriched
GROUP BY ALL
