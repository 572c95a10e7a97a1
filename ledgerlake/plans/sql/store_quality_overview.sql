-- with: silver_stores
-- Per region of the cleaned stores: coordinate validity, repeated ids, openings after the first sale.
WITH repeats AS (SELECT store_id, count(*) > 1 AS repeated FROM stores GROUP BY store_id),
first_sale AS (
    SELECT store_id, min(CAST(transaction_datetime AS DATE)) AS first_sale
    FROM pos_transactions WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT s.region, count(*) AS num_stores,
       count(*) FILTER (WHERE s.valid_coordinates) AS valid_coordinates,
       count(*) FILTER (WHERE NOT s.valid_coordinates) AS invalid_coordinates,
       count(*) FILTER (WHERE r.repeated) AS repeated_ids,
       count(*) FILTER (WHERE s.opening_date > f.first_sale) AS opened_after_first_sale
FROM silver_stores s
LEFT JOIN repeats r ON s.store_id = r.store_id
LEFT JOIN first_sale f ON s.store_id = f.store_id
GROUP BY s.region
