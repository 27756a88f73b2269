-- Amounts rounded to cents, halves away from zero.
SELECT id, amount_dc, CAST(round(amount_dc, 2) AS DECIMAL(19, 2)) AS amount_cents,
       round(amount_dc, 2) <> amount_dc AS changed
FROM bank_transactions
