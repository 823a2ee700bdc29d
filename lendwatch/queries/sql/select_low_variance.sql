-- uses: feature_cells
SELECT feature, column_position::INT AS column_position, var_samp(value) AS variance,
       coalesce(variance > 0.01, false) AS kept
FROM feature_cells
GROUP BY feature, column_position
