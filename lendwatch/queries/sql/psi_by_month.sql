-- uses: drift_indexes
SELECT snapshot_date, baseline_date, psi, psi_status FROM drift_indexes WHERE kind = 'month'
