-- uses: silver_loan_ledger
SELECT days || 'dpd_' || mob || 'mob' AS label_def, snapshot_date, mob, days AS dpd,
       count(*) AS n_labels,
       count(*) FILTER (delay >= days) AS n_defaults,
       n_defaults / n_labels AS default_rate
FROM (SELECT snapshot_date, mob, dpd AS delay, unnest([30, 60, 90]) AS days FROM silver_loan_ledger)
WHERE mob IN (3, 6, 9)
GROUP BY snapshot_date, mob, days
