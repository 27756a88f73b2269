-- The ledger exactly as stored.
SELECT * FROM bank_transactions
