-- uses: observed_cells
SELECT feature, (row_number() OVER (ORDER BY n_missing DESC, column_position))::INT AS rank,
       n_missing, missing_pct,
       CASE WHEN missing_pct > 40 THEN 'drop' WHEN missing_pct > 10 THEN 'flag' ELSE 'ok' END AS band
FROM (
    SELECT feature, column_position, count(*) - count(value) AS n_missing,
           100 * n_missing / count(*) AS missing_pct
    FROM observed_cells
    GROUP BY feature, column_position
)
QUALIFY rank <= 15
