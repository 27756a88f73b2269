-- Live settlements on a control account.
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
la AS (
    SELECT * REPLACE (
        rtrim(ledger_account) AS ledger_account, rtrim(account_class) AS account_class,
        rtrim(description) AS description, rtrim(balance_side) AS balance_side)
    FROM ledger_accounts
),
live AS (
    SELECT * FROM tx WHERE type = 'S' AND status IS NOT NULL AND status <> 'V'
),
ctl AS (
    SELECT DISTINCT ledger_account FROM la WHERE account_class IN ('D', 'C')
)
SELECT id, offset_ledger_account, debtor_number, amount_dc FROM live
WHERE offset_ledger_account IN (SELECT ledger_account FROM ctl)
