-- uses: gold_feature_store
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM gold_feature_store),
inputs AS (
    FROM (SELECT * EXCLUDE (customer_id, snapshot_date, loan_types, indicators) FROM numbered)
    UNPIVOT (value FOR feature IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT row_id, unnest(loan_types || indicators), 1 FROM numbered
),
margins AS (
    SELECT customer_id, snapshot_date, model_name, training_date,
           intercept + coalesce(sum(value * coefficients[list_position(feature_cols, feature)]), 0)
               AS margin
    FROM numbered
    ASOF JOIN model_bank ON snapshot_date >= training_date
    JOIN inputs USING (row_id)
    GROUP BY row_id, customer_id, snapshot_date, model_name, training_date, intercept
)
SELECT customer_id, snapshot_date, (margin > 0)::INT AS prediction,
       round(1 / (1 + exp(-margin)), 4) AS probability, model_name, training_date
FROM margins
