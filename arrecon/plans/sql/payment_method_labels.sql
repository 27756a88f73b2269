-- Every payment code with its method name and row count.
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
SELECT payment_type, CASE payment_type
        WHEN 'A' THEN 'Automatic collection' WHEN 'B' THEN 'On credit' WHEN 'C' THEN 'Check'
        WHEN 'D' THEN 'Post dated cheque' WHEN 'E' THEN 'EFT' WHEN 'F' THEN 'Factoring'
        WHEN 'H' THEN 'Chipknip' WHEN 'I' THEN 'Collection' WHEN 'K' THEN 'Cash'
        WHEN 'L' THEN 'Factoring: Letter of credit' WHEN 'M' THEN 'Not accepted letter of credit'
        WHEN 'N' THEN 'Promissory note' WHEN 'O' THEN 'Debt collection' WHEN 'P' THEN 'Payment on delivery'
        WHEN 'Q' THEN 'Confirming: Cheque' WHEN 'R' THEN 'Credit card' WHEN 'S' THEN 'To be settled'
        WHEN 'T' THEN 'Factoring: Collection' WHEN 'U' THEN 'Confirming: On credit' WHEN 'V' THEN 'ESR payments'
        WHEN 'W' THEN 'Letter of credit' WHEN 'X' THEN 'Payments in CHF' WHEN 'Y' THEN 'Payments in FC'
        WHEN 'Z' THEN 'Payments abroad' ELSE payment_type END AS label, count(*) AS rows FROM tx GROUP BY payment_type
