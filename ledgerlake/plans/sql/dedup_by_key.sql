-- One store row per store_id, the first-sorting row kept.
SELECT store_id, store_name, street, city, postal_code, region, latitude, longitude, store_size_sqm, opening_date
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_name NULLS FIRST, street NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, store_size_sqm NULLS FIRST, opening_date NULLS FIRST) AS rn FROM stores)
WHERE rn = 1
