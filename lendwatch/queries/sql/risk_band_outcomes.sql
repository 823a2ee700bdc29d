-- uses: score_label_match
SELECT snapshot_date,
       CASE WHEN probability < 0.3 THEN 'low' WHEN probability < 0.7 THEN 'medium' ELSE 'high' END
           AS risk_band,
       count(*) AS n_scores,
       count(label) AS n_matched,
       count(*) FILTER (label = 1) AS n_defaults,
       avg(label) AS actual_rate,
       avg(probability) FILTER (label IS NOT NULL) AS mean_probability
FROM score_label_match
GROUP BY ALL
