WITH per_row AS (
    SELECT features.snapshot_date,
           list(date_diff('month', features.snapshot_date, labels.snapshot_date)) AS lags,
           count(label) AS n_pairs
    FROM (SELECT row_number() OVER () AS row_id, * FROM book_features) AS features
    LEFT JOIN book_labels AS labels USING (customer_id)
    GROUP BY row_id, features.snapshot_date
)
SELECT snapshot_date,
       count(*) AS n_feature_rows,
       count(*) FILTER (n_pairs = 0) AS n_unlabelled,
       count(*) FILTER (n_pairs > 1) AS n_multiplied,
       sum(len([months FOR months IN lags IF months <= 0]))::BIGINT AS n_known,
       sum(len([months FOR months IN lags IF months BETWEEN 1 AND 5]))::BIGINT AS n_early,
       sum(len([months FOR months IN lags IF months >= 6]))::BIGINT AS n_matured
FROM per_row
GROUP BY ALL
