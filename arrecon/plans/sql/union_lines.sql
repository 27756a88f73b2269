-- Imbalanced settlements and invoice terms as one set of lines.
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
),
la AS (
    SELECT * REPLACE (
        rtrim(ledger_account) AS ledger_account, rtrim(account_class) AS account_class,
        rtrim(description) AS description, rtrim(balance_side) AS balance_side)
    FROM ledger_accounts
),
posted AS (
    SELECT * FROM tx
    WHERE type = 'W' AND status IN ('C', 'A', 'P', 'J') AND coalesce(entry_number, '') <> ''
),
live AS (
    SELECT * FROM tx WHERE type = 'S' AND status IS NOT NULL AND status <> 'V'
),
m AS (
    SELECT match_id, round(sum(round(amount_dc, 2)), 2) AS matched_amount
    FROM posted WHERE match_id IS NOT NULL GROUP BY match_id
),
cust AS (
    SELECT * FROM acc WHERE account_type = 'C' AND coalesce(debtor_code, '') <> ''
),
ctl AS (
    SELECT DISTINCT ledger_account FROM la WHERE account_class IN ('D', 'C')
),
imbalanced AS (
    SELECT t.id, t.invoice_number, t.entry_number, t.debtor_number, t.tc_code,
           t.value_date AS invoice_date, t.amount_dc AS receipt_paid, m.matched_amount
    FROM live t
    JOIN cust c ON t.debtor_number = c.debtor_number
    LEFT JOIN m ON m.match_id = t.id
    WHERE t.transaction_type = 'K'
      AND t.offset_ledger_account IN (SELECT ledger_account FROM ctl)
      AND abs(round(coalesce(t.amount_dc, 0), 2)) <> abs(coalesce(m.matched_amount, 0))
),
sd AS (
    SELECT id, min(value_date) AS value_date FROM tx WHERE value_date IS NOT NULL GROUP BY id
),
terms AS (
    SELECT t.id, t.invoice_number, t.entry_number, t.debtor_number, t.creditor_number, t.tc_code,
           t.match_id, t.due_date, t.amount_dc,
           c.account_name AS offset_name, c.debtor_code AS relation, c.credit_line, t.invoice_date,
           coalesce(sd.value_date, TIMESTAMP '2021-05-12 00:00:00') AS active_date,
           t.amount_dc AS invoice_amount,
           CASE WHEN t.match_id IS NOT NULL THEN t.amount_dc END AS receipt_paid,
           CASE WHEN t.exchange_rate = 0 THEN t.exchange_rate ELSE 1.0 / t.exchange_rate END AS exchange_rate
    FROM posted t
    JOIN cust c ON t.debtor_number = c.debtor_number
    LEFT JOIN sd ON sd.id = t.match_id
    WHERE t.transaction_type = 'K'
)
SELECT 'settlement' AS source, id, invoice_number, entry_number, debtor_number, invoice_date,
       CAST(NULL AS TIMESTAMP) AS active_date, CAST(NULL AS DECIMAL(19, 4)) AS invoice_amount, receipt_paid
FROM imbalanced
UNION ALL
SELECT 'term', id, invoice_number, entry_number, debtor_number, invoice_date, active_date, invoice_amount, receipt_paid
FROM terms
