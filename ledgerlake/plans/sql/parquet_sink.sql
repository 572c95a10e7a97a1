-- The till lines after a write and read-back: unchanged.
SELECT * FROM pos_transactions
