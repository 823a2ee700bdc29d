-- uses: silver_loan_ledger
SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob,
       count(*) AS n_statements,
       count(DISTINCT loan_id) AS n_loans,
       count(*) FILTER (dpd >= 30) AS n_past_due,
       n_past_due / n_statements AS past_due_rate,
       coalesce(sum(overdue_amt) FILTER (dpd >= 30), 0) AS overdue_total
FROM silver_loan_ledger
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
