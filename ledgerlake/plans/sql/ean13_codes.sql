-- The standard barcode of every product id.
SELECT product_id, c || CAST((10 - (
           (CAST(c[1] AS INTEGER) + CAST(c[3] AS INTEGER) + CAST(c[5] AS INTEGER)
            + CAST(c[7] AS INTEGER) + CAST(c[9] AS INTEGER) + CAST(c[11] AS INTEGER))
           + 3 * (CAST(c[2] AS INTEGER) + CAST(c[4] AS INTEGER) + CAST(c[6] AS INTEGER)
            + CAST(c[8] AS INTEGER) + CAST(c[10] AS INTEGER) + CAST(c[12] AS INTEGER))) % 10) % 10 AS VARCHAR) AS ean13
FROM (
    SELECT product_id, '400' || lpad(CAST(product_id % 10000 AS VARCHAR), 4, '0')
                              || lpad(CAST(product_id % 100000 AS VARCHAR), 5, '0') AS c
    FROM (SELECT DISTINCT product_id FROM products)
)
