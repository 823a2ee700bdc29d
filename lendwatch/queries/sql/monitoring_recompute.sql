-- More labels never take a class away, so the repair ends in the records for all labels.
-- uses: monitoring_records, performance_by_run
SELECT now.*, before.auc AS auc_before,
       (now.accuracy, now.auc, now.precision, now.recall, now.f1,
        now.default_rate_actual, now.default_rate_predicted)
       IS DISTINCT FROM
       (before.accuracy, before.auc, before.precision, before.recall, before.f1,
        before.default_rate_actual, before.default_rate_predicted) AS changed
FROM monitoring_records AS now
LEFT JOIN (FROM performance_by_run WHERE labels_as_of = DATE '2024-10-01') AS before
    USING (snapshot_date)
WHERE snapshot_date <= DATE '2024-10-01'
