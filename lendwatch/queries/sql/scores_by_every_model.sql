-- Each feature row as scored by each saved model.
-- uses: feature_rows
SELECT customer_id, snapshot_date, (margin > 0)::INT AS prediction,
       round(1 / (1 + exp(-margin)), 4) AS probability, model.model_name, model.training_date
FROM (
    SELECT *, model.intercept + list_dot_product(
               model.coefficients,
               [coalesce(features[list_position(names, name)], 0) FOR name IN model.feature_cols]
           ) AS margin
    FROM (SELECT *, unnest((SELECT list(model_bank) FROM model_bank)) AS model FROM feature_rows)
)
