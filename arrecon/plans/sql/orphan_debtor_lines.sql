-- Ledger lines whose debtor number matches no partner row.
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
acc AS (
    SELECT * REPLACE (
        rtrim(debtor_number) AS debtor_number, rtrim(debtor_code) AS debtor_code,
        rtrim(account_name) AS account_name, rtrim(account_type) AS account_type,
        rtrim(city) AS city, rtrim(country) AS country)
    FROM accounts
)
SELECT id, type, debtor_number, amount_dc FROM tx t
WHERE debtor_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM acc a WHERE a.debtor_number = t.debtor_number)
