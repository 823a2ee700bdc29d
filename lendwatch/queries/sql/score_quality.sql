-- uses: score_label_match
WITH shares AS (
    SELECT *,
           sum(label) OVER up_to / nullif(sum(label) OVER month, 0) AS of_defaults,
           sum(1 - label) OVER up_to / nullif(sum(1 - label) OVER month, 0) AS of_others
    FROM score_label_match
    WHERE label IS NOT NULL
    WINDOW month AS (PARTITION BY snapshot_date), up_to AS (month ORDER BY probability)
)
SELECT snapshot_date, count(*) AS n_matched,
       max(abs(of_defaults - of_others)) AS ks_statistic,
       avg((probability - label) ** 2) AS brier_score,
       avg(probability - label) AS calibration_gap
FROM shares
GROUP BY ALL
