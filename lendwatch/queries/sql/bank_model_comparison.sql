-- uses: scores_by_every_model, first_label_per_customer
WITH labelled AS (
    SELECT scores.snapshot_date, training_date, probability, label
    FROM scores_by_every_model AS scores JOIN first_label_per_customer USING (customer_id)
),
areas AS (
    SELECT snapshot_date, training_date,
           round_even(sum(sign(bad.probability - good.probability) + 1) * 5000 / count(*), 0) / 10000
               AS auc
    FROM labelled AS bad JOIN labelled AS good USING (snapshot_date, training_date)
    WHERE bad.label = 1 AND good.label = 0
    GROUP BY ALL
)
SELECT snapshot_date, training_date, n_rows, auc,
       auc IS NOT NULL
           AND row_number() OVER (PARTITION BY snapshot_date ORDER BY auc DESC, training_date) = 1
           AS is_best
FROM (SELECT snapshot_date, training_date, count(*) AS n_rows FROM labelled GROUP BY ALL)
LEFT JOIN areas USING (snapshot_date, training_date)
