-- uses: score_label_match, score_pairs
SELECT snapshot_date,
       count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       max(points / (2 * n_pairs)) AS auc
FROM score_label_match LEFT JOIN score_pairs USING (snapshot_date)
GROUP BY ALL
