-- with: enriched
-- Amounts of every enriched line.
SELECT transaction_id, quantity, price_incl_vat, discount_percent, subtotal, discount_amount, total_amount FROM enriched
