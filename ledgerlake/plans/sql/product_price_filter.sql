-- Product rows with a positive price.
SELECT * FROM products WHERE unit_price > 0
