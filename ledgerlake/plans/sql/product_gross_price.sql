-- Every product row with its gross price rounded to cents, ties to even.
SELECT *, round_even(unit_price * (1 + vat_rate) * 100, 0) / 100 AS price_incl_vat FROM products
