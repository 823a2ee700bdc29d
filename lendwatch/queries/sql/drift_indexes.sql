-- The stability index of each sample; null without a baseline.
-- uses: drift_samples, drift_buckets
SELECT kind, model_name, training_date, feature, snapshot_date, baseline_date,
       round(sum(contribution), 4) AS psi,
       CASE WHEN psi < 0.10 THEN 'Stable'
            WHEN psi < 0.25 THEN 'Minor Shift - Monitor Closely'
            WHEN psi >= 0.25 THEN 'Major Shift - Retrain Model' END AS psi_status
FROM (FROM drift_buckets UNION ALL BY NAME FROM drift_samples)
GROUP BY kind, model_name, training_date, feature, snapshot_date, baseline_date
