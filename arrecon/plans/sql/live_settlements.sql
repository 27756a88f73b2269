-- Settlements whose status is neither null nor V.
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
live AS (
    SELECT * FROM tx WHERE type = 'S' AND status IS NOT NULL AND status <> 'V'
)
SELECT id, status, debtor_number, amount_dc FROM live
