"""Model evaluation: label matching, confusion matrix metrics and the ROC curve.

Scores are pre-aggregated to counts per distinct probability. Published probabilities have four
decimal places, so the windows below cover about 10,000 values per group regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from lendwatch.functions.numeric import reported, safe_divide
from lendwatch.functions.policy import risk_band
from lendwatch.operators.labels import get_earliest_labels
from lendwatch.operators.ordering import running_sum
from lendwatch.operators.skew import salted_join
from lendwatch.schema import CUSTOMER, LOAN, MONTH

# Number of quantiles per class, taken from a sketch with a rank error of 0.01%.
# This bounds the AUC error at about 1/500 + 2/10,000 for any score distribution.
AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 10_000

# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96

# Maps each confusion matrix cell to its (prediction, label) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def with_earliest_label(
    df: DataFrame, labels: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the customer's earliest label to every row, as `label`, `label_date` and `label_loan`."""
    earliest_labels = get_earliest_labels(labels).select(
        CUSTOMER, "label", col(MONTH).alias("label_date"), col(LOAN).alias("label_loan")
    )
    return salted_join([df], [CUSTOMER], lookup=earliest_labels, how=how)


def with_future_label(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply `with_earliest_label`, keeping only rows that predate their label to avoid leakage."""
    return with_earliest_label(features, labels, "inner").filter(
        col("label_date") > col(MONTH)
    )


def match_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `matched_on` to every score, plus `label` and `label_date` (null if unmatched).

    Scores are joined to their customer's earliest label. If any score in a month has a loan ID, the
    loan ID must match too. Months without loan IDs skip this check, or they would have no matches.
    """
    if LOAN not in scores.columns:
        scores = scores.withColumn(LOAN, lit(None).cast("string"))
    # Safe to broadcast: one date and flag per month, regardless of the number of scores.
    monthly_flags = scores.groupBy(MONTH).agg((F.count(LOAN) > 0).alias("by_loan"))
    joined = with_earliest_label(scores, labels).join(broadcast(monthly_flags), MONTH)
    by_loan = col("by_loan")
    is_match = ~by_loan | (col(LOAN) == col("label_loan"))
    return joined.select(
        *scores.columns,
        when(by_loan, "loan").otherwise("customer").alias("matched_on"),
        when(is_match, col("label")).alias("label"),
        when(is_match, col("label_date")).alias("label_date"),
    )


def count_outcomes(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows as `n` per group, published probability, prediction and label."""
    probability = reported(col("probability")).alias("probability")
    return matched.groupBy(*keys, probability, "prediction", "label").agg(
        F.count("*").alias("n")
    )


def weight_if(condition: Column) -> Column:
    """Return the row's count `n` if the condition is true, otherwise 0."""
    return when(condition, col("n")).otherwise(0)


def confusion_counts() -> list[Column]:
    """Build the `tp`, `fp`, `fn` and `tn` aggregates from `prediction`, `label` and `n`."""
    return [
        expr(f"sum(if(prediction = {prediction} and label = {label}, n, 0)) as {name}")
        for name, (prediction, label) in CONFUSION_CELLS.items()
    ]


def confusion_rates() -> dict[str, Column]:
    """Return the rates derived from `confusion_counts`; all null unless both classes are present."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    n_matched = tp + fp + fn + tn
    rates = {
        "accuracy": safe_divide(tp + tn, n_matched),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "default_rate_actual": safe_divide(tp + fn, n_matched),
        "default_rate_predicted": safe_divide(tp + fp, n_matched),
    }
    has_both_classes = (tp + fn > 0) & (fp + tn > 0)
    return {name: when(has_both_classes, rate) for name, rate in rates.items()}


def compute_metrics(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute confusion counts and rates, the exact AUC and `extra_aggs` per group.

    `counts` is the output of `count_outcomes`. The AUC is the fraction of (default, non-default)
    pairs in which the default scores higher, with ties counting as half. Cumulative sums give the
    concordant and discordant pair counts. Both include ties, which cancel out in the difference.
    """
    positives = weight_if(col("label") == 1)
    negatives = weight_if(col("label") == 0)
    cumulative_window = Window.partitionBy(*keys).orderBy("probability")
    concordant_or_tied = positives * F.sum(negatives).over(cumulative_window).cast(
        "double"
    )
    discordant_or_tied = negatives * F.sum(positives).over(cumulative_window).cast(
        "double"
    )
    n_pairs = F.sum(positives) * F.sum(negatives).cast("double")
    return (
        counts.withColumn("lead", concordant_or_tied - discordant_or_tied)
        .groupBy(*keys)
        .agg(
            *confusion_counts(),
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            F.sum(positives + negatives).alias("n_matched"),
            F.sum(weight_if(isnull("label"))).alias("n_unmatched"),
            try_divide(n_pairs + F.sum("lead"), 2 * n_pairs).alias("auc"),
            *extra_aggs,
        )
        .withColumns(confusion_rates())
    )


def approximate_auc(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an AUC within 0.005 per group, for scores of any precision.

    A sketch reduces each class to evenly spaced quantiles, which avoids ranking or shuffling by
    score. The AUC of the two sets of quantiles approximates the AUC of the full data.
    """
    midpoints = ", ".join(f"{(i + 0.5) / AUC_QUANTILES}D" for i in range(AUC_QUANTILES))
    labelled_score = when(col("label").isNotNull(), col("probability"))
    quantiles = percentile_approx(
        labelled_score, expr(f"array({midpoints})"), AUC_SKETCH_ACCURACY
    )
    class_quantiles = (
        matched.groupBy(*keys, "label")
        .agg(F.count("*").alias("class_size"), quantiles.alias("quantiles"))
        .select(
            *keys,
            "label",
            "class_size",
            explode_outer("quantiles").alias("probability"),
        )
        .withColumns({"n": lit(1), "prediction": lit(None).cast("int")})
    )

    def get_class_size(label: int) -> Column:
        return F.max(when(col("label") == label, col("class_size")).otherwise(0))

    class_sizes = get_class_size(1).alias("ones"), get_class_size(0).alias("zeros")
    metrics = compute_metrics(class_quantiles, keys, *class_sizes)
    return metrics.selectExpr(*keys, "ones as n_positive", "zeros as n_negative", "auc")


def auc_confidence_interval(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the AUC, its `standard_error` and a 95% confidence interval per labelled group.

    A row's placement value is the fraction of the other class it is correctly ranked against, with
    ties counting as half. The AUC is the mean placement in either class, and its variance is the
    sum of the variances of the two means (DeLong et al., 1988). The interval is clipped to [0, 1].
    The standard error and interval are null unless each class has at least two rows.
    """
    label, n, placement, size = map(col, ("label", "n", "placement", "size"))
    group_window = Window.partitionBy(*keys)
    class_window = Window.partitionBy(*keys, label)
    cumulative_window = group_window.orderBy("probability")
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives, positives = (F.sum(weight_if(label == outcome)) for outcome in (0, 1))

    def compute_midrank_cdf(count: Column) -> Column:
        return try_divide(
            count.over(cumulative_window) - count.over(tie_window) / 2,
            count.over(group_window),
        )

    placement_expr = when(label == 1, compute_midrank_cdf(negatives)).otherwise(
        1 - compute_midrank_cdf(positives)
    )
    with_placements = (
        count_outcomes(matched.dropna(subset="label"), keys)
        .withColumn("placement", placement_expr)
        .withColumn("size", F.sum(n).over(class_window))
        .withColumn("mean", F.sum(n * placement).over(class_window) / size)
    )
    variance = F.sum(try_divide(n * (placement - col("mean")) ** 2 / size, size - 1))
    metrics = with_placements.groupBy(*keys).agg(
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.max("mean").alias("auc"),
        when(least(positives, negatives) > 1, sqrt(variance)).alias("standard_error"),
    )
    auc = col("auc")
    margin = Z_SCORE_95 * col("standard_error")
    low = greatest(auc - margin, lit(0.0))
    high = least(auc + margin, lit(1.0))
    has_margin = margin.isNotNull()
    return metrics.withColumns(
        {"auc_low": when(has_margin, low), "auc_high": when(has_margin, high)}
    )


def threshold_curve(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion metrics per group, using each distinct probability as the threshold."""
    label = col("label")
    threshold_counts = (
        matched.dropna(subset="label")
        .groupBy(*keys, reported(col("probability")).alias("threshold"))
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )
    tp, fp = (
        running_sum(name, keys, desc("threshold"))
        for name in ("positives", "negatives")
    )
    window = Window.partitionBy(*keys)
    positives = F.sum("positives").over(window)
    negatives = F.sum("negatives").over(window)
    return threshold_counts.select(
        *keys,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, positives).alias("recall"),
        safe_divide(fp, negatives).alias("false_positive_rate"),
    )


def separation_and_calibration(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute separation and calibration metrics, which complement the AUC, per labelled group.

    `ks_statistic` is the maximum distance between the two classes' score CDFs, and is null unless
    both are present. `brier_score` is the mean squared error of the probabilities.
    `calibration_gap` is the mean probability minus the actual default rate.
    """
    counts = count_outcomes(matched.dropna(subset="label"), keys)
    window = Window.partitionBy(*keys)
    label = col("label")
    n = col("n")

    def compute_cdf(outcome: int) -> Column:
        class_count = F.sum(weight_if(label == outcome))
        return try_divide(
            class_count.over(window.orderBy("probability")), class_count.over(window)
        )

    error = col("probability") - label
    return (
        counts.withColumn("gap", F.abs(compute_cdf(1) - compute_cdf(0)))
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_matched"),
            F.max("gap").alias("ks_statistic"),
            (F.sum(n * error * error) / F.sum(n)).alias("brier_score"),
            (F.sum(n * error) / F.sum(n)).alias("calibration_gap"),
        )
    )


def outcomes_by_risk_band(matched: DataFrame) -> DataFrame:
    """Compute the actual default rate and mean predicted probability per month and risk band."""
    probability = col("probability")
    label = col("label")
    return matched.groupBy(MONTH, risk_band(probability).alias("risk_band")).agg(
        F.count("*").alias("n_scores"),
        F.count(label).alias("n_matched"),
        count_if(label == 1).alias("n_defaults"),
        avg(label).alias("actual_rate"),
        avg(when(label.isNotNull(), probability)).alias("mean_probability"),
    )
