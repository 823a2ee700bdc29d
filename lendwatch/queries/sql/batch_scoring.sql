-- uses: scores_by_every_model
SELECT *
FROM scores_by_every_model AS scores
WHERE training_date = (
    SELECT max(training_date) FROM model_bank WHERE training_date <= scores.snapshot_date
)
