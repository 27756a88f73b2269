-- Every term with the value date its match points at, else 2021-05-12.
WITH tx AS (
    SELECT * REPLACE (
        rtrim(type) AS type, rtrim(status) AS status, rtrim(transaction_type) AS transaction_type,
        rtrim(statement_type) AS statement_type, rtrim(payment_type) AS payment_type,
        rtrim(entry_number) AS entry_number, rtrim(invoice_number) AS invoice_number,
        rtrim(supplier_invoice_number) AS supplier_invoice_number, rtrim(debtor_number) AS debtor_number,
        rtrim(creditor_number) AS creditor_number, rtrim(offset_ledger_account) AS offset_ledger_account,
        rtrim(description) AS description, rtrim(tc_code) AS tc_code,
        rtrim(offset_reference) AS offset_reference, rtrim(order_number) AS order_number)
    FROM bank_transactions
),
sd AS (
    SELECT id, min(value_date) AS value_date FROM tx WHERE value_date IS NOT NULL GROUP BY id
)
SELECT t.id, t.match_id, coalesce(sd.value_date, TIMESTAMP '2021-05-12 00:00:00') AS active_date,
       sd.value_date IS NOT NULL AS found
FROM tx t LEFT JOIN sd ON sd.id = t.match_id
WHERE t.type = 'W'
