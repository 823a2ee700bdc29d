"""Backtest model decay by continuing to evaluate each model after it has been superseded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, max_by

from lendwatch.frames import create_local_df, union_all, filter_as_of
from lendwatch.functions.numeric import reported
from lendwatch.models.classifiers import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    fit_classifier,
)
from lendwatch.models.dataset import train_holdout_split
from lendwatch.operators.performance import (
    count_outcomes,
    compute_metrics,
    with_future_label,
)
from lendwatch.schema import DATE, DOUBLE, LONG, MONTH, TRAINING_DATE, struct
from lendwatch.session import map_concurrently
from lendwatch.sources.scratch import materialize

DECAY_SCHEMA = struct(
    snapshot_date=DATE, training_date=DATE, n_outcomes=LONG, auc=DOUBLE, auc_lost=DOUBLE
)


def compute_monthly_auc_decay(
    features: DataFrame,
    labels: DataFrame,
    training_dates: Sequence[date],
    model_name: str = "logistic_regression",
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Compute AUC per training date and later month, on the outcomes that arrived in that month.

    Each model is fitted on the training split of the data available as of its date, so it has seen
    none of the customers it is evaluated on. `auc_lost` is the AUC gap to the latest model trained
    before that month, i.e. the cost of not retraining. Both metrics are null unless both classes
    are present. Dates whose training data lacks a class are skipped. No models are saved.
    """
    spark = features.sparkSession
    keys = [MONTH, TRAINING_DATE]
    by_label_date = with_future_label(features, labels).withColumn(
        MONTH, col("label_date")
    )
    outcomes = materialize(by_label_date)

    def score_out_of_time(training_date: date) -> DataFrame | None:
        as_of_dfs = (filter_as_of(df, training_date) for df in (features, labels))
        train, _ = train_holdout_split(*as_of_dfs, config.fit_partitions)
        if not train.has_both_classes:
            return None
        out_of_time_df = outcomes.filter(col(MONTH) > training_date)
        scores = fit_classifier(model_name, train, config).score_table(
            out_of_time_df, MONTH, "label"
        )
        return scores.withColumn(TRAINING_DATE, lit(training_date))

    results = map_concurrently(spark, score_out_of_time, sorted(set(training_dates)))
    scored_dfs = [scores for scores in results if scores is not None]
    if not scored_dfs:
        return create_local_df(spark, [], DECAY_SCHEMA)
    latest_model_auc = max_by("auc", TRAINING_DATE).over(Window.partitionBy(MONTH))
    metrics = compute_metrics(count_outcomes(union_all(scored_dfs), keys), keys)
    return metrics.withColumn("auc_lost", latest_model_auc - col("auc")).select(
        *keys,
        col("n_matched").alias("n_outcomes"),
        *(reported(col(name)).alias(name) for name in ("auc", "auc_lost")),
    )
