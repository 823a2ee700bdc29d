-- uses: feature_pairs
SELECT feature_a, feature_b, CASE WHEN isfinite(correlation) THEN round(correlation, 6) END AS correlation
FROM feature_pairs
