-- Till lines with a cleaned product, with its category and prices.
SELECT t.*, p.category, p.unit_price, p.price_incl_vat
FROM pos_transactions t
JOIN (
    SELECT product_id, category, unit_price, round_even(unit_price * (1 + vat_rate) * 100, 0) / 100 AS price_incl_vat
    FROM (SELECT *, row_number() OVER (
              PARTITION BY product_id
              ORDER BY ean NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
                       brand NULLS FIRST, unit_price NULLS FIRST, unit_size NULLS FIRST, vat_rate NULLS FIRST,
                       is_active NULLS FIRST) AS rn
          FROM products)
    WHERE rn = 1 AND is_active AND unit_price > 0
) p ON t.product_id = p.product_id
