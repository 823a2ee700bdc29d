-- One row per labelled customer and feature, from their earliest row. A missing value is null.
-- uses: feature_rows, first_label_per_customer
SELECT label, unnest(names) AS feature, generate_subscripts(names, 1) AS column_position,
       unnest([if(isnan(value), NULL, value) FOR value IN stored]) AS value,
       greatest(earliest.snapshot_date, first_label_per_customer.snapshot_date) AS known_from
FROM (
    FROM feature_rows
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY snapshot_date, [coalesce(value, '-inf'::DOUBLE) FOR value IN stored]
    ) = 1
) AS earliest
JOIN first_label_per_customer USING (customer_id)
