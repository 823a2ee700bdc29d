-- uses: typed_statements
WITH months AS (
    SELECT unnest(['2023-09-01', '2024-03-01', '2024-06-01', '2024-10-01']::DATE[]) AS snapshot_date
),
stored AS (SELECT * EXCLUDE (is_resent) FROM typed_statements WHERE NOT is_resent),
resent AS (SELECT * EXCLUDE (is_resent) FROM typed_statements WHERE is_resent),
changes AS (
    SELECT 'kept' AS change, * FROM (FROM stored INTERSECT ALL FROM resent)
    UNION ALL SELECT 'removed', * FROM (FROM stored EXCEPT ALL FROM resent)
    UNION ALL SELECT 'added', * FROM (FROM resent EXCEPT ALL FROM stored)
)
SELECT snapshot_date,
       count(*) FILTER (change = 'kept') AS n_kept,
       count(*) FILTER (change = 'removed') AS n_removed,
       count(*) FILTER (change = 'added') AS n_added,
       count(*) FILTER (change <> 'added' AND mob = 6 AND dpd >= 30) AS n_defaults_before,
       count(*) FILTER (change <> 'removed' AND mob = 6 AND dpd >= 30) AS n_defaults_after
FROM changes JOIN months USING (snapshot_date)
GROUP BY ALL
