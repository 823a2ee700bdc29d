-- uses: monitoring_records, performance_by_run
SELECT snapshot_date, n_predictions, psi, figures.* EXCLUDE (snapshot_date)
FROM monitoring_records
LEFT JOIN (
    FROM performance_by_run
    WHERE labels_as_of >= snapshot_date
    QUALIFY labels_as_of = min(labels_as_of) OVER (PARTITION BY snapshot_date)
) AS figures USING (snapshot_date)
