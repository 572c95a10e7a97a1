-- Active product rows.
SELECT * FROM products WHERE is_active
