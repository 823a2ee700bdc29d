-- uses: run_months
SELECT run.snapshot_date,
       (SELECT count(*) FROM book_features WHERE snapshot_date = run.snapshot_date) AS n_feature_rows,
       (SELECT count(*) FROM book_labels WHERE snapshot_date = run.snapshot_date) AS n_labels,
       (SELECT count(*) FROM book_scores WHERE snapshot_date = run.snapshot_date) AS n_scores,
       run.snapshot_date >= DATE '2023-06-01' AS build_labels,
       build_labels AND month(run.snapshot_date) IN (1, 7) AS retrain,
       training_date AS model_date,
       build_labels AND model_date IS NOT NULL
           AND run.snapshot_date IN (SELECT snapshot_date FROM book_features) AS run_scoring,
       build_labels AND run.snapshot_date IN (SELECT snapshot_date FROM book_scores) AS run_monitoring
FROM run_months AS run ASOF LEFT JOIN model_bank ON run.snapshot_date >= training_date
