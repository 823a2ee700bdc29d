-- uses: first_label_per_customer
WITH matched AS (
    SELECT model_name, training_date, probability, label
    FROM (SELECT *, count(loan_id) OVER (PARTITION BY snapshot_date) AS n_loans FROM book_scores) AS scores
    JOIN first_label_per_customer AS labels USING (customer_id)
    WHERE n_loans = 0 OR scores.loan_id = labels.loan_id
)
SELECT model_name, training_date, threshold,
       count(*) FILTER (probability >= threshold AND label = 1) AS tp,
       count(*) FILTER (probability >= threshold AND label = 0) AS fp,
       count(*) FILTER (probability < threshold AND label = 1) AS fn,
       count(*) FILTER (probability < threshold AND label = 0) AS tn,
       tp / (tp + fp) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       fp / greatest(fp + tn, 1) AS false_positive_rate
FROM (SELECT DISTINCT model_name, training_date, probability AS threshold FROM matched)
JOIN matched USING (model_name, training_date)
GROUP BY model_name, training_date, threshold
