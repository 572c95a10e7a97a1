-- Every store row with its coordinate-box flag.
SELECT *, coalesce(latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15, false) AS valid_coordinates FROM stores
