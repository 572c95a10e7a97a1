-- Every store row with coordinate flag and quality score.
SELECT *, coalesce(latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15, false) AS valid_coordinates, CASE WHEN coalesce(latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15, false) THEN 1.0 ELSE 0.5 END AS data_quality_score FROM stores
