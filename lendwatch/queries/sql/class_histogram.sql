-- Amounts are in cents until the last step.
-- uses: observed_cells
WITH debts AS (
    SELECT label, (value::VARCHAR::DECIMAL(24, 2) * 100)::HUGEINT AS cents
    FROM observed_cells
    WHERE feature = 'outstanding_debt' AND value IS NOT NULL
),
bins AS (
    SELECT label, count(*) AS total,
           min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
           if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS span,
           unnest(range(40))::INT AS bin
    FROM debts
    GROUP BY label
)
SELECT bins.label, bin,
       (low * 40 + span * bin) / 4000 AS lower_edge,
       (low * 40 + span * (bin + 1)) / 4000 AS upper_edge,
       count(cents) AS n_rows,
       count(cents) / (total * span / 4000) AS density
FROM bins LEFT JOIN debts ON bins.label = debts.label AND least((cents - low) * 40 // span, 39) = bin
GROUP BY bins.label, bin, low, span, total
