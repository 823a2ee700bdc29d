-- uses: silver_loan_ledger
WITH loans AS (
    SELECT snapshot_date, loan_id, max(balance) AS owed, max(dpd) AS days
    FROM silver_loan_ledger
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, count(*) AS n_loans, sum(owed) AS balance,
       sum(if(days >= 30, owed, 0)) / balance AS par_30,
       sum(if(days >= 60, owed, 0)) / balance AS par_60,
       sum(if(days >= 90, owed, 0)) / balance AS par_90
FROM loans
WHERE owed > 0
GROUP BY snapshot_date
