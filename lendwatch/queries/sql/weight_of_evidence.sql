-- uses: observed_cells
WITH cells AS (FROM observed_cells WHERE known_from <= DATE '2024-07-01'),
samples AS (
    SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ordered,
           count(*) - sum(label) AS all_good, sum(label) AS all_defaults
    FROM cells
    GROUP BY feature
    HAVING min(label) < max(label)
),
edged AS (
    SELECT * EXCLUDE (ordered),
           list_distinct([ordered[(len(ordered) * k + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM samples
),
buckets AS (
    SELECT feature, if(value IS NULL, -1, len([1 FOR edge IN edges IF edge < value]))::INT AS bucket,
           min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_default,
           n_good / (all_good + 1e-6) + 1e-6 AS g, n_default / (all_defaults + 1e-6) + 1e-6 AS d
    FROM cells JOIN edged USING (feature)
    GROUP BY feature, bucket, all_good, all_defaults
)
SELECT * EXCLUDE (g, d), round(ln(g / d), 6) AS woe,
       round(sum((g - d) * ln(g / d)) OVER (PARTITION BY feature), 6) AS information_value
FROM buckets
