"""Policy thresholds for risk scores, drift and model performance."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

DECISION_THRESHOLD = 0.5

AUC_TARGET = 0.70
AUC_ALERT = 0.65

PSI_MINOR_SHIFT = 0.10
PSI_MAJOR_SHIFT = 0.25

MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7

# Labels for the three PSI bands in monitoring records and on the dashboard.
PSI_STATUSES = (
    "Stable",
    "Minor Shift - Monitor Closely",
    "Major Shift - Retrain Model",
)
PSI_DASHBOARD_BANDS = ("Stable", "Monitor", "Retrain")

RETRAIN = "Retrain"
REVIEW = "Review"
NO_ACTION = "No action"


def _assign_band(
    value: Column,
    medium_threshold: float,
    high_threshold: float,
    labels: tuple[str, ...],
) -> Column:
    low, medium, high = labels
    return (
        when(value < medium_threshold, low)
        .when(value < high_threshold, medium)
        .when(value >= high_threshold, high)
    )


def psi_status(psi: Column, wording: tuple[str, ...] = PSI_STATUSES) -> Column:
    """Map a population stability index (PSI) to its band label; null if the PSI is null."""
    return _assign_band(psi, PSI_MINOR_SHIFT, PSI_MAJOR_SHIFT, wording)


def risk_band(probability: Column) -> Column:
    """Map a probability of default to `low`, `medium` or `high`."""
    return _assign_band(
        probability,
        MEDIUM_RISK_THRESHOLD,
        HIGH_RISK_THRESHOLD,
        ("low", "medium", "high"),
    )


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability of default exceeds `DECISION_THRESHOLD`, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def _breach_reason(auc_breached: Column, psi_breached: Column) -> Column:
    return (
        when(auc_breached & psi_breached, "both")
        .when(auc_breached, "auc")
        .when(psi_breached, "psi")
    )


def governance_decision(auc: Column, psi: Column) -> dict[str, Column]:
    """Return columns for the governance `action` and its `reason` (the breached metrics).

    A null metric never triggers an action.
    """
    retrain_reason = _breach_reason(auc < AUC_ALERT, psi >= PSI_MAJOR_SHIFT)
    review_reason = _breach_reason(auc < AUC_TARGET, psi >= PSI_MINOR_SHIFT)
    action = when(retrain_reason.isNotNull(), RETRAIN).when(
        review_reason.isNotNull(), REVIEW
    )
    return {
        "action": action.otherwise(NO_ACTION),
        "reason": coalesce(retrain_reason, review_reason),
    }
