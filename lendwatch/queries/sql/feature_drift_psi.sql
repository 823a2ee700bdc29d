-- uses: drift_indexes
SELECT snapshot_date, feature, psi, psi_status
FROM drift_indexes
WHERE kind = 'feature' AND baseline_date IS NOT NULL
