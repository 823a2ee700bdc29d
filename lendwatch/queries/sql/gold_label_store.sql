-- uses: silver_loan_ledger
SELECT loan_id, customer_id, coalesce(dpd >= 30, false)::INT AS label, '30dpd_6mob' AS label_def,
       snapshot_date
FROM silver_loan_ledger
WHERE mob = 6 AND snapshot_date >= DATE '2023-06-01'
