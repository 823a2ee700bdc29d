-- uses: select_low_variance, feature_pairs
WITH candidates AS (SELECT feature FROM select_low_variance WHERE kept)
SELECT feature,
       first(feature_a ORDER BY round(abs(correlation), 6) DESC, position_a) AS closest_feature,
       max(round(abs(correlation), 6)) AS max_correlation,
       coalesce(max(abs(correlation)) <= 0.85, true) AS kept
FROM candidates
LEFT JOIN (FROM feature_pairs WHERE feature_a IN (FROM candidates)) ON feature = feature_b
GROUP BY feature
