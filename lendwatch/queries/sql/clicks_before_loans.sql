-- Every pair of a click row and a loan start of its customer in the same or a later month.
-- uses: silver_clickstream, silver_loan_ledger
SELECT clicks.* EXCLUDE (snapshot_date), loans.snapshot_date AS start_month
FROM silver_clickstream AS clicks
JOIN silver_loan_ledger AS loans
  ON clicks.customer_id = loans.customer_id AND clicks.snapshot_date <= loans.snapshot_date
WHERE loans.mob = 0
