-- uses: first_label_per_customer
SELECT scores.customer_id, scores.loan_id, scores.snapshot_date, prediction, probability, matched_on,
       label, labels.snapshot_date AS label_date
FROM (
    SELECT *, if(count(loan_id) OVER (PARTITION BY snapshot_date) > 0, 'loan', 'customer') AS matched_on
    FROM book_scores
) AS scores
LEFT JOIN first_label_per_customer AS labels
  ON scores.customer_id = labels.customer_id
 AND (matched_on = 'customer' OR scores.loan_id = labels.loan_id)
