"""Trigger retraining from monitoring metrics rather than on a fixed schedule.

Each month the active model scores the new applications and is evaluated on two metrics:

* the PSI of those scores against its own scores for the previous month's applications, so that
  a model change is not mistaken for population drift;
* its AUC on the outcomes that arrived in that month, none of which it was trained on.

If the governance rule triggers retraining, a model is trained on all data available as of that
month. It is dated one day later, so it becomes active the following month.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lendwatch import schema
from lendwatch.frames import (
    rebalance_by_month,
    collect_small,
    filter_months,
    create_local_df,
    get_distinct_months,
    filter_as_of,
)
from lendwatch.functions import policy
from lendwatch.functions.numeric import reported
from lendwatch.models.bank import ModelRegistry, SavedModel
from lendwatch.models.classifiers import DEFAULT_TRAINING_CONFIG, TrainingConfig
from lendwatch.operators.performance import (
    count_outcomes,
    compute_metrics,
    with_future_label,
)
from lendwatch.operators.stability import score_counts, score_stability
from lendwatch.plans.training import train_if_possible
from lendwatch.schema import MONTH
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.scratch import materialize

# Months evaluated per job. Months after a retraining are re-evaluated with the new model.
MONTHS_PER_CHECK = 6


def run_governed_retraining(
    mart: Datamart,
    features: DataFrame,
    labels: DataFrame,
    first_month: date,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> None:
    """Score, evaluate and retrain as needed for each month with features from `first_month` on.

    The initial model is trained in the first of those months with sufficient data. Writes models,
    predictions and one decision per scored month. The rule has no minimum sample size; each
    decision reports its sample sizes in `n_predictions` and `n_outcomes`.
    """
    registry = ModelRegistry(mart.spark, mart.model_bank_folder)
    feature_months = get_distinct_months(features)
    pending = [month for month in feature_months if month >= first_month]

    def try_train(training_date: date) -> bool:
        return train_if_possible(
            registry, features, labels, feature_months[0], training_date, config
        )

    while pending and not try_train(pending[0]):
        pending.pop(0)
    while pending:
        model, months = registry.latest(as_of=pending[0]), pending[:MONTHS_PER_CHECK]
        baseline = [month for month in feature_months if month < months[0]][-1:]
        predictions = materialize(
            model.predict(filter_months(features, [*baseline, *months]))
        )
        decisions = _collect_decisions_until_retraining(
            _evaluate_model(model, predictions, features, labels, months)
        )
        last_decision = decisions[-1]
        if (
            last_decision["action"] == policy.RETRAIN
            and last_decision[MONTH] > model.training_date
        ):
            last_decision["retrained"] = try_train(
                last_decision[MONTH] + timedelta(days=1)
            )
        completed = pending[: len(decisions)]
        pending = pending[len(decisions) :]
        mart.predictions.replace(
            rebalance_by_month(filter_months(predictions, completed)), completed
        )
        mart.governance.replace(
            create_local_df(mart.spark, decisions, schema.GOVERNANCE), completed
        )


def _evaluate_model(
    model: SavedModel,
    predictions: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    months: Sequence[date],
) -> DataFrame:
    """Return the model's metrics and governance decision for each of `months`."""
    available_features = filter_as_of(features, max(months))
    available_labels = filter_as_of(labels, max(months))
    label_date = col("label_date")
    outcomes = with_future_label(available_features, available_labels).filter(
        label_date.isin(list(months)) & (label_date > model.training_date)
    )
    scores = model.classifier.score_table(
        outcomes.withColumn(MONTH, label_date), MONTH, "label"
    )
    performance = compute_metrics(count_outcomes(scores, [MONTH]), [MONTH])
    stability = filter_months(score_stability(score_counts(predictions)), months)
    metrics = stability.join(performance, MONTH, "left").select(
        MONTH,
        lit(model.classifier.name).alias("model_name"),
        lit(model.training_date).alias(schema.TRAINING_DATE),
        col("n_current").alias("n_predictions"),
        coalesce("n_matched", lit(0)).alias("n_outcomes"),
        reported(col("auc")).alias("auc"),
        "psi",
    )
    return metrics.withColumns(policy.governance_decision(col("auc"), col("psi")))


def _collect_decisions_until_retraining(decisions_df: DataFrame) -> list[dict]:
    """Collect decisions in month order, up to and including the first that triggers retraining."""
    decisions = []
    for row in collect_small(decisions_df.orderBy(MONTH), "monthly verdicts"):
        decisions.append({**row.asDict(), "retrained": False})
        if row.action == policy.RETRAIN:
            break
    return decisions
