-- Per month: the pairs of a default and a non-default, and their points: 2 for a win, 1 for a tie.
-- uses: score_label_match
SELECT snapshot_date, count(*) AS n_pairs, sum(sign(bad.probability - good.probability) + 1) AS points
FROM score_label_match AS bad JOIN score_label_match AS good USING (snapshot_date)
WHERE bad.label = 1 AND good.label = 0
GROUP BY ALL
