-- uses: monitoring_records
SELECT snapshot_date, auc, psi,
       ['No action', 'Review', 'Retrain'][1 + greatest(auc_level, psi_level)] AS action,
       CASE WHEN auc_level > psi_level THEN 'auc'
            WHEN psi_level > auc_level THEN 'psi'
            WHEN auc_level > 0 THEN 'both' END AS reason
FROM (
    SELECT *, CASE WHEN auc < 0.65 THEN 2 WHEN auc < 0.70 THEN 1 ELSE 0 END AS auc_level,
           CASE WHEN psi >= 0.25 THEN 2 WHEN psi >= 0.10 THEN 1 ELSE 0 END AS psi_level
    FROM monitoring_records
)
