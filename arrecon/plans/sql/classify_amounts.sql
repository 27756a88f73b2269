-- Each posted term's amount routed to its report column.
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
)
SELECT id, transaction_type, statement_type,
    CASE WHEN (transaction_type IN ('C', 'K', 'T', 'Q', 'W') AND coalesce(statement_type, '') <> 'F')
           OR (transaction_type IN ('C', 'K', 'T', 'Q', 'D') AND statement_type = 'F') THEN amount_dc END AS invoice_amount,
    CASE WHEN match_id IS NOT NULL AND transaction_type NOT IN ('Y', 'Z') THEN amount_dc END AS receipt_paid,
    CASE WHEN (transaction_type NOT IN ('C', 'K', 'T', 'Q', 'W', 'Y', 'Z', 'F', 'U') AND coalesce(statement_type, '') <> 'F')
           OR (transaction_type IN ('Y', 'Z') AND match_id IS NULL)
           OR transaction_type = 'N'
           OR (transaction_type IN ('F', 'U') AND statement_type = 'F') THEN amount_dc END AS other,
    CASE WHEN transaction_type IN ('F', 'U') AND coalesce(statement_type, '') <> 'F' THEN amount_dc END AS disc_surc,
    CASE WHEN transaction_type IN ('C', 'K', 'T', 'Q', 'W')
           OR (transaction_type IN ('F', 'U') AND statement_type = 'F') THEN transaction_type END AS kept_type
FROM posted
