-- Active debtors per city.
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
active AS (
    SELECT t.debtor_number AS offset_number
    FROM posted t JOIN cust c ON t.debtor_number = c.debtor_number
    WHERE t.transaction_type = 'K' AND (CAST(t.processing_date AS DATE) BETWEEN DATE '1800-01-01' AND DATE '2021-05-05' OR (t.type = 'S' AND t.processing_date IS NULL))
    UNION
    SELECT t.debtor_number
    FROM live t
    JOIN cust c ON t.debtor_number = c.debtor_number
    LEFT JOIN m ON m.match_id = t.id
    WHERE t.transaction_type = 'K' AND (CAST(t.processing_date AS DATE) BETWEEN DATE '1800-01-01' AND DATE '2021-05-05' OR (t.type = 'S' AND t.processing_date IS NULL))
      AND t.offset_ledger_account IN (SELECT ledger_account FROM ctl)
      AND abs(round(coalesce(t.amount_dc, 0), 2)) <> abs(coalesce(m.matched_amount, 0))
    UNION
    SELECT creditor_number FROM (
    SELECT t.id, t.invoice_number, t.entry_number, t.tc_code,
           sum(t.amount_dc - m.matched_amount) AS residual,
           min(t.value_date) AS first_value_date, max(t.value_date) AS last_value_date,
           max(t.debtor_number) AS debtor_number, max(t.creditor_number) AS creditor_number,
           sum(t.amount_tc) AS amount_tc
    FROM live t
    JOIN cust c ON t.debtor_number = c.debtor_number
    JOIN m ON m.match_id = t.id
    WHERE t.transaction_type = 'K' AND coalesce(t.entry_number, '') <> '' AND (CAST(t.processing_date AS DATE) BETWEEN DATE '1800-01-01' AND DATE '2021-05-05' OR (t.type = 'S' AND t.processing_date IS NULL))
    GROUP BY t.id, t.invoice_number, t.entry_number, t.tc_code
    HAVING round(sum(coalesce(t.amount_dc, 0) - coalesce(m.matched_amount, 0)), 2) <> 0
) r
)
SELECT a.city, count(DISTINCT d.offset_number) AS debtors, count(*) AS accounts
FROM active d JOIN acc a ON a.debtor_number = d.offset_number GROUP BY a.city
