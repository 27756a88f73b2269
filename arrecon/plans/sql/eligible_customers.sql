-- Partner rows of type C with a relation code.
WITH acc AS (
    SELECT * REPLACE (
        rtrim(debtor_number) AS debtor_number, rtrim(debtor_code) AS debtor_code,
        rtrim(account_name) AS account_name, rtrim(account_type) AS account_type,
        rtrim(city) AS city, rtrim(country) AS country)
    FROM accounts
),
cust AS (
    SELECT * FROM acc WHERE account_type = 'C' AND coalesce(debtor_code, '') <> ''
)
SELECT account_id, debtor_number, debtor_code, account_name, credit_line FROM cust
