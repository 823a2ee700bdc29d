-- The unrounded correlation of each feature with each later one.
-- uses: feature_cells
SELECT a.feature AS feature_a, b.feature AS feature_b, a.column_position AS position_a,
       corr(a.value, b.value) AS correlation
FROM feature_cells AS a JOIN feature_cells AS b USING (row_id)
WHERE a.column_position < b.column_position
GROUP BY ALL
