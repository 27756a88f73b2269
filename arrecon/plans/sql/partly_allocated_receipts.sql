-- Live settlements whose matched terms do not add up to the receipt.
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
)
SELECT s.id, s.debtor_number, s.amount_dc, m.matched_amount,
       round(coalesce(s.amount_dc, 0), 2) - coalesce(m.matched_amount, 0) AS unallocated
FROM live s JOIN m ON m.match_id = s.id
WHERE round(coalesce(s.amount_dc, 0), 2) - coalesce(m.matched_amount, 0) <> 0
