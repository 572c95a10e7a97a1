-- Product rows whose barcode is not a valid EAN-13, with the first failing reason.
SELECT product_id, ean, reason FROM (
    SELECT product_id, ean,
           CASE WHEN ean IS NULL THEN 'missing'
                WHEN length(ean) <> 13 THEN 'length'
                WHEN NOT regexp_full_match(ean, '[0-9]{13}') THEN 'characters'
                WHEN CAST(substr(ean, 13, 1) AS INTEGER) <> (10 - (
                        (CAST(substr(ean, 1, 1) AS INTEGER) + CAST(substr(ean, 3, 1) AS INTEGER)
                         + CAST(substr(ean, 5, 1) AS INTEGER) + CAST(substr(ean, 7, 1) AS INTEGER)
                         + CAST(substr(ean, 9, 1) AS INTEGER) + CAST(substr(ean, 11, 1) AS INTEGER))
                        + 3 * (CAST(substr(ean, 2, 1) AS INTEGER) + CAST(substr(ean, 4, 1) AS INTEGER)
                         + CAST(substr(ean, 6, 1) AS INTEGER) + CAST(substr(ean, 8, 1) AS INTEGER)
                         + CAST(substr(ean, 10, 1) AS INTEGER) + CAST(substr(ean, 12, 1) AS INTEGER))
                     ) % 10) % 10 THEN 'check_digit'
           END AS reason
    FROM products
) WHERE reason IS NOT NULL
