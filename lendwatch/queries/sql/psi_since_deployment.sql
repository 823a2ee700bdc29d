-- uses: drift_indexes
SELECT model_name, training_date, snapshot_date, baseline_date, psi, psi_status
FROM drift_indexes
WHERE kind = 'model'
