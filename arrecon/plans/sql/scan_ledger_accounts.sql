-- The chart of accounts exactly as stored.
SELECT * FROM ledger_accounts
