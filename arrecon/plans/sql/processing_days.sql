-- Processing day of each line and whether it is inside the window.
SELECT id, processing_date, CAST(processing_date AS DATE) AS processing_day,
       CAST(processing_date AS DATE) BETWEEN DATE '1800-01-01' AND DATE '2021-05-05' AS within_cutoff
FROM bank_transactions
