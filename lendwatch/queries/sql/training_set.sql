-- uses: feature_rows
SELECT customer_id, feature_rows.snapshot_date, loan_id, labels.snapshot_date AS label_date, label,
       features
FROM feature_rows JOIN book_labels AS labels USING (customer_id)
WHERE feature_rows.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-07-01'
  AND labels.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-07-01'
