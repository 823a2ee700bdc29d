-- uses: monitoring_records
SELECT snapshot_date, strftime(snapshot_date, '%Y-%m') AS month_label,
       auc, auc < 0.70 AS below_target, auc < 0.65 AS below_alert,
       auc IS NOT NULL AND count(auc) OVER (ORDER BY snapshot_date DESC) = 1 AS is_latest_auc,
       coalesce(psi, 0) AS psi,
       CASE WHEN psi >= 0.25 THEN 'Retrain' WHEN psi >= 0.10 THEN 'Monitor' ELSE 'Stable' END AS psi_band,
       predicted_default_rate,
       last_value(default_rate_actual IGNORE NULLS) OVER (ORDER BY snapshot_date) AS actual_default_rate
FROM monitoring_records
