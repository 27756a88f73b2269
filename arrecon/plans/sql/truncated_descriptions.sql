-- Descriptions cut to 25 characters.
SELECT id, rtrim(substring(rtrim(description), 1, 25)) AS short_description FROM bank_transactions
