-- uses: monitoring_records
SELECT snapshot_date, model_name, training_date, auc, psi,
       max(snapshot_date) OVER () AS latest_scored_date,
       (row_number() OVER (ORDER BY snapshot_date DESC) - 1)::INT AS n_months_waiting
FROM monitoring_records
QUALIFY auc IS NOT NULL AND count(auc) OVER (ORDER BY snapshot_date DESC) = 1
