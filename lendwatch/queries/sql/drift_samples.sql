-- Every sample whose stability is measured, next to its baseline: the scores of a month, those of
-- one model in a month, and the values of one feature in a month.
-- uses: feature_cells
WITH rounded AS (
    SELECT feature, snapshot_date, value::VARCHAR::DECIMAL(38, 20) * 10000 AS scaled,
           if(abs(scaled % 2) = 0.5, trunc(scaled), round(scaled))::DOUBLE / 10000 AS value
    FROM feature_cells
),
samples AS (
    SELECT 'month' AS kind, snapshot_date, list_sort(list(probability)) AS sample
    FROM book_scores GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'model' AS kind, model_name, training_date, snapshot_date,
           list_sort(list(probability)) AS sample
    FROM book_scores GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'feature' AS kind, feature, snapshot_date, list_sort(list(value)) AS sample
    FROM rounded GROUP BY ALL
)
SELECT *,
       if(kind = 'model', first(snapshot_date) OVER series, lag(snapshot_date) OVER series)
           AS baseline_date,
       if(kind = 'model', first(sample) OVER series, lag(sample) OVER series) AS baseline
FROM samples
WINDOW series AS (PARTITION BY kind, model_name, training_date, feature ORDER BY snapshot_date)
