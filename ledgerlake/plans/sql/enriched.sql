-- The enriched till lines: deduplicated, cleaned dimensions joined to every line.
-- The surviving row of a repeated key is the one whose other columns sort first
-- (nulls first), matching the Spark job.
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
clean_stores AS (
    SELECT store_id, region, city FROM store_rows WHERE rn = 1
),
clean_products AS (
    SELECT product_id, category, unit_price,
           round_even(unit_price * (1 + vat_rate) * 100, 0) / 100 AS price_incl_vat
    FROM product_rows
    WHERE rn = 1 AND is_active AND unit_price > 0
),
priced AS (
    SELECT t.transaction_id, t.store_id, t.product_id, t.transaction_datetime, t.quantity,
           t.discount_percent, t.payment_method, t.received_at,
           s.region, s.city, p.category, p.unit_price, p.price_incl_vat,
           t.quantity * p.price_incl_vat AS subtotal
    FROM pos_transactions t
    JOIN clean_stores s ON t.store_id = s.store_id
    JOIN clean_products p ON t.product_id = p.product_id
)
SELECT transaction_id, store_id, product_id, transaction_datetime, quantity, discount_percent,
       payment_method, received_at, region, city, category, unit_price, price_incl_vat,
       subtotal,
       subtotal * discount_percent AS discount_amount,
       round_even((subtotal - subtotal * discount_percent) * 100, 0) / 100 AS total_amount,
       CAST(year(transaction_datetime) AS INTEGER) AS year,
       CAST(month(transaction_datetime) AS INTEGER) AS month,
       CAST(isodow(transaction_datetime) AS INTEGER) AS weekday,
       CAST(hour(transaction_datetime) AS INTEGER) AS hour
FROM priced
