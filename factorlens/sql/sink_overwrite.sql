-- The statement panel read back after replacing the target with it.
SELECT * FROM balance_history
