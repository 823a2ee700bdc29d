-- The ten decile buckets of each sample that has a baseline.
-- uses: drift_samples
WITH edged AS (
    SELECT *, [
               round(baseline[floor(spot)::INT + 1] * (1 - spot % 1)
                     + baseline[ceil(spot)::INT + 1] * (spot % 1), 8)
               FOR spot IN [(len(baseline) - 1) * k / 10 FOR k IN range(1, 10)]
           ] AS edges
    FROM drift_samples
    WHERE baseline IS NOT NULL
),
bucketed AS (
    SELECT *, [len([1 FOR edge IN edges IF edge <= value]) FOR value IN baseline] AS before,
           [len([1 FOR edge IN edges IF edge <= value]) FOR value IN sample] AS after
    FROM edged
)
SELECT kind, model_name, training_date, feature, snapshot_date, baseline_date, bucket,
       edges[bucket] AS lower_edge,
       edges[bucket + 1] AS upper_edge,
       len(list_filter(before, lambda found: found = bucket)) AS n_baseline,
       len(list_filter(after, lambda found: found = bucket)) AS n_current,
       n_baseline / (len(before) + 1e-6) + 1e-6 AS b,
       n_current / (len(after) + 1e-6) + 1e-6 AS c,
       (c - b) * ln(c / b) AS contribution
FROM (SELECT *, unnest(range(10))::INT AS bucket FROM bucketed)
