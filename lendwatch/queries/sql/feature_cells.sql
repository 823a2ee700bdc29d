-- One row per feature row and feature, with 0 for a missing value.
-- uses: feature_rows
SELECT row_number() OVER () AS row_id, snapshot_date, unnest(names) AS feature,
       generate_subscripts(names, 1) AS column_position, unnest(features) AS value
FROM feature_rows
