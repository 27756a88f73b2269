-- Inverted exchange rate; 0 and null stay as they are.
SELECT id, exchange_rate, CASE WHEN exchange_rate = 0 THEN exchange_rate ELSE 1.0 / exchange_rate END AS reciprocal
FROM bank_transactions
