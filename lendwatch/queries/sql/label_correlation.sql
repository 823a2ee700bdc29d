-- uses: observed_cells
SELECT feature, (row_number() OVER (ORDER BY abs(correlation) DESC, column_position))::INT AS rank,
       correlation
FROM (
    SELECT feature, column_position, round(corr(coalesce(value, 0), label), 6) AS correlation
    FROM observed_cells
    GROUP BY ALL
)
WHERE isfinite(correlation)
QUALIFY rank <= 15
