-- The partner master exactly as stored.
SELECT * FROM accounts
