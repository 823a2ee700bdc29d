-- uses: drift_buckets
SELECT snapshot_date, baseline_date, bucket, lower_edge, upper_edge, n_baseline, n_current,
       round(contribution, 6) AS contribution
FROM drift_buckets
WHERE kind = 'month'
