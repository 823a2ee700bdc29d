-- uses: uncapped_values
WITH caps AS (
    SELECT snapshot_date, column_name,
           list(value ORDER BY value NULLS LAST)[(count(value) * 97 + 99) // 100]::DOUBLE AS cap
    FROM uncapped_values
    GROUP BY ALL
)
SELECT snapshot_date, column_name,
       count(value) AS n_values,
       cap,
       count(*) FILTER (value > cap) AS n_capped,
       avg(value) AS mean_before,
       avg(if(value > cap, cap, value)) AS mean_after
FROM uncapped_values JOIN caps USING (snapshot_date, column_name)
GROUP BY ALL
