-- Probabilities are in ten-thousandths until the last step.
WITH latest AS (
    SELECT snapshot_date, round(probability * 10000)::BIGINT AS score
    FROM book_scores
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
),
bins AS (
    SELECT snapshot_date,
           min(score) - if(min(score) = max(score), 5000, 0) AS low,
           if(min(score) = max(score), 10000, max(score) - min(score)) AS span,
           unnest(range(20))::INT AS bin
    FROM latest
    GROUP BY snapshot_date
)
SELECT bin, bins.snapshot_date,
       (low * 20 + span * bin) / 200000 AS lower_edge,
       (low * 20 + span * (bin + 1)) / 200000 AS upper_edge,
       count(score) AS n_rows,
       CASE WHEN lower_edge < 0.3 THEN 'low' WHEN lower_edge < 0.7 THEN 'medium' ELSE 'high' END
           AS risk_band
FROM bins LEFT JOIN latest ON least((score - low) * 20 // span, 19) = bin
GROUP BY bins.snapshot_date, bin, low, span
