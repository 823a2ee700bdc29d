-- uses: feature_rows, first_label_per_customer
WITH observed AS (
    SELECT label, names, features
    FROM feature_rows JOIN first_label_per_customer AS labels USING (customer_id)
    WHERE greatest(feature_rows.snapshot_date, labels.snapshot_date) <= DATE '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY feature_rows.snapshot_date, [coalesce(value, '-inf'::DOUBLE) FOR value IN stored]
    ) = 1
),
correlations AS (
    SELECT feature, place, abs(round(corr(value, label), 6)) AS strength
    FROM (
        SELECT label, unnest(names) AS feature, generate_subscripts(names, 1) AS place,
               unnest(features) AS value
        FROM observed
    )
    GROUP BY ALL
)
SELECT count(*) AS n_total,
       sum(label)::BIGINT AS n_default,
       round_even(n_default * 10000 / n_total, 0) / 10000 AS default_rate,
       if(n_default = 0, 0, round_even((n_total - n_default) * 100 / n_default, 0) / 100)
           AS imbalance_ratio,
       max(len(names))::INT AS n_features,
       (SELECT first(feature ORDER BY strength DESC, place) FROM correlations WHERE isfinite(strength))
           AS top_feature
FROM observed
HAVING n_total > 0
