-- uses: score_label_match
SELECT snapshot_date,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       count(*) - count(label) AS n_unmatched,
       CASE WHEN min(label) < max(label) THEN (tp + tn) / count(label) END AS accuracy,
       CASE WHEN min(label) < max(label) THEN if(tp = 0, 0, tp / (tp + fp)) END AS precision,
       CASE WHEN min(label) < max(label) THEN tp / (tp + fn) END AS recall,
       CASE WHEN min(label) < max(label) THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM score_label_match
GROUP BY snapshot_date
