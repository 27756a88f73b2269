-- Debtor and creditor control accounts and how often each is listed.
WITH la AS (
    SELECT * REPLACE (
        rtrim(ledger_account) AS ledger_account, rtrim(account_class) AS account_class,
        rtrim(description) AS description, rtrim(balance_side) AS balance_side)
    FROM ledger_accounts
)
SELECT ledger_account, count(*) AS listed FROM la WHERE account_class IN ('D', 'C') GROUP BY ledger_account
