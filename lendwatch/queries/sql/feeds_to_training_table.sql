-- uses: gold_feature_store, gold_label_store
WITH features AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'avg_fe_%'), coalesce(COLUMNS('^avg_fe_\d+$'), 0) AS '\0'
    FROM gold_feature_store
)
SELECT features.*, loan_id, labels.snapshot_date AS label_date, label
FROM features JOIN gold_label_store AS labels USING (customer_id)
WHERE greatest(features.snapshot_date, labels.snapshot_date) <= DATE '2024-07-01'
