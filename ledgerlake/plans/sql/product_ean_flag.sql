-- Every product row with its 13-byte EAN flag.
SELECT *, octet_length(encode(ean)) = 13 AS valid_ean FROM products
