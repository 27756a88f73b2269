-- Days from first invoice to last settlement per invoice group.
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
posted AS (
    SELECT * FROM tx
    WHERE type = 'W' AND status IN ('C', 'A', 'P', 'J') AND coalesce(entry_number, '') <> ''
),
cust AS (
    SELECT * FROM acc WHERE account_type = 'C' AND coalesce(debtor_code, '') <> ''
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
),
groups AS (
    SELECT invoice_number, entry_number, debtor_number, creditor_number, offset_name, relation, tc_code,
           min(invoice_date) AS invoice_date, max(active_date) AS active_date, max(due_date) AS due_date,
           sum(invoice_amount) AS invoice_amount, sum(receipt_paid) AS receipt_paid,
           sum(coalesce(amount_dc, 0)) AS other_invoice,
           coalesce(sum(invoice_amount), 0) - coalesce(sum(receipt_paid), 0) AS saldo
    FROM terms
    GROUP BY invoice_number, entry_number, debtor_number, creditor_number, offset_name, relation, tc_code
)
SELECT invoice_number, entry_number, debtor_number, creditor_number, offset_name, relation, tc_code, invoice_date AS start_date, active_date AS end_date,
       CAST(CASE WHEN invoice_amount = 0 THEN NULL
                 WHEN CAST(active_date AS DATE) - CAST(invoice_date AS DATE) = 0 THEN NULL
                 ELSE CAST(active_date AS DATE) - CAST(invoice_date AS DATE) END AS INTEGER) AS active_days
FROM groups
