-- Till lines by the first reason they are lost on the way into the enriched table.
WITH store_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name NULLS FIRST, street NULLS FIRST, city NULLS FIRST,
                 postal_code NULLS FIRST, region NULLS FIRST, latitude NULLS FIRST,
                 longitude NULLS FIRST, store_size_sqm NULLS FIRST, opening_date NULLS FIRST
    ) AS rn
    FROM stores
),
product_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY ean NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                 subcategory NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
                 unit_size NULLS FIRST, vat_rate NULLS FIRST, is_active NULLS FIRST
    ) AS rn
    FROM products
),
clean_store_ids AS (SELECT DISTINCT store_id FROM store_rows WHERE rn = 1),
raw_product_ids AS (SELECT DISTINCT product_id FROM products),
clean_product_ids AS (
    SELECT DISTINCT product_id FROM product_rows WHERE rn = 1 AND is_active AND unit_price > 0
)
SELECT reason, count(*) AS num_lines FROM (
    SELECT CASE WHEN t.store_id IS NULL THEN 'null_store'
                WHEN t.store_id NOT IN (SELECT store_id FROM clean_store_ids) THEN 'unknown_store'
                WHEN t.product_id IS NULL THEN 'null_product'
                WHEN t.product_id NOT IN (SELECT product_id FROM raw_product_ids) THEN 'unknown_product'
                WHEN t.product_id NOT IN (SELECT product_id FROM clean_product_ids) THEN 'removed_product'
                ELSE 'kept' END AS reason
    FROM pos_transactions t
)
GROUP BY reason
