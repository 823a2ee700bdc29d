-- uses: psi_by_month, performance_by_run
SELECT volumes.*, psi, psi_status, figures.* EXCLUDE (snapshot_date, labels_as_of, n_matched)
FROM (
    SELECT snapshot_date,
           last(model_name ORDER BY training_date, model_name) AS model_name,
           max(training_date) AS training_date,
           count(*) AS n_predictions,
           round_even(sum(prediction) * 10000 / count(*), 0) / 10000 AS predicted_default_rate
    FROM book_scores
    GROUP BY snapshot_date
) AS volumes
JOIN psi_by_month USING (snapshot_date)
LEFT JOIN (FROM performance_by_run WHERE labels_as_of = DATE '2024-12-01') AS figures
    USING (snapshot_date)
