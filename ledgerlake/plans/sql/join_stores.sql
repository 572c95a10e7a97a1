-- Till lines with a cleaned store, with its region and city.
SELECT t.*, s.region, s.city
FROM pos_transactions t
JOIN (SELECT store_id, region, city FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_name NULLS FIRST, street NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, store_size_sqm NULLS FIRST, opening_date NULLS FIRST) AS rn FROM stores) WHERE rn = 1) s
  ON t.store_id = s.store_id
