-- Rows and amounts by type, status and transaction type.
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
SELECT type, status, transaction_type, count(*) AS rows, sum(amount_dc) AS amount_dc,
       count(*) FILTER (WHERE amount_dc IS NULL) AS null_amounts
FROM tx GROUP BY type, status, transaction_type
