-- uses: silver_loan_ledger
WITH states AS (
    SELECT loan_id, snapshot_date, least(greatest(max(installments_missed), 0), 4) AS missed
    FROM silver_loan_ledger
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
)
SELECT now.snapshot_date, before.missed AS missed_before, now.missed AS missed_now,
       count(*) AS n_loans,
       count(*) / sum(count(*)) OVER (PARTITION BY now.snapshot_date, before.missed) AS roll_rate
FROM states AS now
JOIN states AS before
  ON now.loan_id = before.loan_id AND now.snapshot_date = before.snapshot_date + INTERVAL 1 MONTH
GROUP BY now.snapshot_date, before.missed, now.missed
