-- uses: score_label_match
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM score_label_match WHERE label IS NOT NULL
), placements AS (
    SELECT own.snapshot_date, own.label, own.id,
           avg((sign(own.probability - other.probability) * (2 * own.label - 1) + 1) / 2) AS placement
    FROM numbered AS own
    LEFT JOIN numbered AS other ON own.snapshot_date = other.snapshot_date AND own.label = 1 - other.label
    GROUP BY ALL
), classes AS (
    SELECT snapshot_date,
           count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           avg(placement) FILTER (label = 1) AS auc,
           sqrt(var_samp(placement) FILTER (label = 1) / n_positive
              + var_samp(placement) FILTER (label = 0) / n_negative) AS standard_error
    FROM placements
    GROUP BY snapshot_date
)
SELECT *,
       if(standard_error IS NULL, NULL, greatest(auc - 1.96 * standard_error, 0)) AS auc_low,
       if(standard_error IS NULL, NULL, least(auc + 1.96 * standard_error, 1)) AS auc_high
FROM classes
