-- uses: run_months, typed_statements
WITH kept AS (
    SELECT *, mob = 6 AND snapshot_date >= DATE '2023-06-01' AS is_labelled
    FROM typed_statements
    WHERE is_resent = (snapshot_date IN ('2023-09-01', '2024-03-01', '2024-06-01', '2024-10-01'))
)
SELECT snapshot_date,
       count(mob) AS n_rows,
       coalesce(sum(overdue_amt), 0) AS overdue_total,
       count(*) FILTER (is_labelled) AS n_labels,
       count(*) FILTER (is_labelled AND dpd >= 30) AS n_defaults
FROM run_months LEFT JOIN kept USING (snapshot_date)
GROUP BY ALL
