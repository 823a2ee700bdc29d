-- The rounded performance of each scored month with the labels known in each run month, wherever
-- those hold both labels.
-- uses: score_label_match, run_months
WITH known AS (
    SELECT matched.*, runs.snapshot_date AS labels_as_of,
           rank() OVER (month ORDER BY probability) + count(*) OVER (month ORDER BY probability)
               AS twice_mid_rank
    FROM score_label_match AS matched JOIN run_months AS runs ON label_date <= runs.snapshot_date
    WINDOW month AS (PARTITION BY matched.snapshot_date, runs.snapshot_date)
),
counts AS (
    SELECT snapshot_date, labels_as_of, count(*) AS n_matched,
           sum(label) AS bad, sum(prediction) AS flagged, sum(label * prediction) AS tp,
           count(*) FILTER (label = prediction) AS hits,
           sum(label * twice_mid_rank) - bad * (bad + 1) AS points
    FROM known
    GROUP BY snapshot_date, labels_as_of
    HAVING min(label) < max(label)
)
SELECT snapshot_date, labels_as_of, n_matched,
       round_even(hits * 10000 / n_matched, 0) / 10000 AS accuracy,
       round_even(points * 5000 / (bad * (n_matched - bad)), 0) / 10000 AS auc,
       round_even(tp * 10000 / greatest(flagged, 1), 0) / 10000 AS precision,
       round_even(tp * 10000 / bad, 0) / 10000 AS recall,
       round_even(tp * 20000 / (bad + flagged), 0) / 10000 AS f1,
       round_even(bad * 10000 / n_matched, 0) / 10000 AS default_rate_actual,
       round_even(flagged * 10000 / n_matched, 0) / 10000 AS default_rate_predicted
FROM counts
