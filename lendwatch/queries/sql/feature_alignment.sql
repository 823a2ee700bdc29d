-- uses: feature_rows
WITH aligned AS (
    SELECT customer_id, snapshot_date, training_date,
           [stored[list_position(names, name)] FOR name IN feature_cols] AS inputs
    FROM feature_rows JOIN model_bank ON training_date = (SELECT max(training_date) FROM model_bank)
)
SELECT customer_id, snapshot_date, training_date,
       [if(value IS NULL OR isnan(value), 0, value) FOR value IN inputs] AS features,
       len([1 FOR value IN inputs IF value IS NULL OR isnan(value)])::INT AS n_filled
FROM aligned
