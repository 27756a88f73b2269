-- Lines processed from 1800-01-01 to 2021-05-05, plus unprocessed settlements.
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
)
SELECT id, type, processing_date, (processing_date IS NULL AND type = 'S') AS unprocessed
FROM tx t WHERE (CAST(t.processing_date AS DATE) BETWEEN DATE '1800-01-01' AND DATE '2021-05-05' OR (t.type = 'S' AND t.processing_date IS NULL))
