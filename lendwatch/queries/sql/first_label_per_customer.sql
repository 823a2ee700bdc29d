SELECT customer_id, loan_id, label, label_def, snapshot_date,
       count(*) OVER customer AS n_labels,
       count(DISTINCT label) OVER customer > 1 AS is_mixed
FROM book_labels
WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY snapshot_date, loan_id NULLS FIRST, label, label_def) = 1
