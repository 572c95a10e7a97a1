-- with: enriched
-- Mean discount rate, total discount and share of discounted lines.
SELECT avg(discount_percent) AS avg_discount,
       sum(discount_amount) AS total_discount,
       CAST(count(*) FILTER (WHERE discount_percent > 0) AS DOUBLE) * 100 / nullif(count(*), 0) AS pct_with_discount
FROM enriched
