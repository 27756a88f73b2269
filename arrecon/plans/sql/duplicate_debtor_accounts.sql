-- Debtor numbers held by two or more partner rows.
WITH acc AS (
    SELECT * REPLACE (
        rtrim(debtor_number) AS debtor_number, rtrim(debtor_code) AS debtor_code,
        rtrim(account_name) AS account_name, rtrim(account_type) AS account_type,
        rtrim(city) AS city, rtrim(country) AS country)
    FROM accounts
)
SELECT debtor_number, count(*) AS accounts, count(DISTINCT account_name) AS names,
       count(*) FILTER (WHERE account_type = 'C') AS customers
FROM acc WHERE debtor_number IS NOT NULL GROUP BY debtor_number HAVING count(*) >= 2
