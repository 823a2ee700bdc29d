-- uses: feature_rows, feature_cells
WITH baselines AS (
    SELECT training_date, feature, avg(value) AS baseline
    FROM feature_cells JOIN model_bank ON snapshot_date <= training_date
    GROUP BY ALL
),
inputs AS (
    SELECT * EXCLUDE (coefficients), unnest(feature_cols) AS feature,
           unnest(coefficients) AS coefficient, generate_subscripts(feature_cols, 1) AS place
    FROM (SELECT row_number() OVER () AS row_id, * FROM feature_rows)
    ASOF JOIN model_bank ON snapshot_date >= training_date
),
terms AS (
    SELECT row_id, customer_id, snapshot_date, training_date, intercept, feature, place,
           coefficient * coalesce(features[list_position(names, feature)], 0) AS term,
           term - coefficient * coalesce(baseline, 0) AS part
    FROM inputs LEFT JOIN baselines USING (training_date, feature)
)
SELECT customer_id, snapshot_date, training_date,
       round(1 / (1 + exp(-intercept - sum(term))), 4) AS probability,
       coalesce(list(feature ORDER BY part DESC, place) FILTER (part > 1e-9), [])[:4] AS reasons,
       coalesce(list(part ORDER BY part DESC) FILTER (part > 1e-9), [])[:4] AS contributions
FROM terms
GROUP BY row_id, customer_id, snapshot_date, training_date, intercept
