"""The monthly pipeline: every stage from the raw feeds to the dashboard.

Each stage takes a list of months and is point-in-time correct: each month uses only the data
available at the time. Processing a batch of months stage by stage therefore gives the same output
as running them one by one, but reads each export only once. A stage whose input was never built
fails and leaves its existing output unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendwatch.models.bank import ModelRegistry
from lendwatch.models.classifiers import DEFAULT_TRAINING_CONFIG, TrainingConfig
from lendwatch.operators.labels import STANDARD_DEFINITION, LabelDefinition
from lendwatch.plans import bronze, gold, monitoring, report, scoring, silver, training
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule, month_range
from lendwatch.session import map_concurrently
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import LEDGER, Exports

Stage = Callable[[Sequence[date]], None]

# Steps run in order; the stages within a step are independent and run concurrently.
Steps = Sequence[Sequence[str]]
DATA_STEPS: Steps = (("bronze",), ("silver",), ("labels", "features"))
MODEL_STEPS: Steps = (
    ("report", "training"),
    ("scoring",),
    ("monitoring",),
    ("dashboard",),
)
ALL_STEPS: Steps = (*DATA_STEPS, *MODEL_STEPS)


@dataclass(frozen=True)
class MonthlyRun:
    """Pipeline stages bound to a datamart. Only ingestion needs the exports or their folder."""

    mart: Datamart
    exports: Exports | str = Exports()
    schedule: Schedule = DEFAULT_SCHEDULE
    definition: LabelDefinition = STANDARD_DEFINITION
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG

    @property
    def bank(self) -> ModelRegistry:
        """The datamart's model registry."""
        return ModelRegistry(self.mart.spark, self.mart.model_bank_folder)

    @property
    def stages(self) -> dict[str, Stage]:
        """Stages by name. Each overwrites only the given months, so it is safe to rerun."""
        return {
            "bronze": self.land,
            "silver": self.clean,
            "labels": self.build_labels,
            "features": self.build_features,
            "report": self.explore,
            "training": self.retrain,
            "scoring": self.score,
            "monitoring": self.monitor,
            "dashboard": self.publish,
        }

    def run(self, month: date, steps: Steps = ALL_STEPS) -> None:
        """Run `steps` for one month, even if it has already been processed."""
        months = month_range(month)
        for step in steps:
            map_concurrently(
                self.mart.spark, lambda name: self.stages[name](months), step
            )

    def load_ledger(self, export_path: str, months: Sequence[date]) -> None:
        """Overwrite `months` of the ledger in bronze, silver and the label store from one export.

        Use this to apply a corrected export. Months with no rows in the export end up empty.
        """
        multiline = (
            self.exports.multiline if isinstance(self.exports, Exports) else None
        )
        bronze.ingest_export(self.mart, LEDGER, export_path, months, multiline)
        silver.build_silver(self.mart, months, [LEDGER.name])
        self.build_labels(months)

    def land(self, months: Sequence[date]) -> None:
        """Ingest the four feeds into bronze."""
        bronze.ingest_feeds(self.mart, self.exports, months)

    def clean(self, months: Sequence[date]) -> None:
        """Build the silver tables."""
        silver.build_silver(self.mart, months)

    def build_labels(self, months: Sequence[date]) -> None:
        """Build the label store."""
        label_months = self._open(months)
        ledger = self.mart.silver("loan_ledger").read_built(label_months)
        gold.write_labels(
            self.mart, ledger, label_months, self.definition, self.schedule
        )

    def build_features(self, months: Sequence[date]) -> None:
        """Build the feature store."""
        gold.write_features(
            self.mart, gold.read_silver_feeds(self.mart, months), months
        )

    def explore(self, months: Sequence[date]) -> None:
        """Write the exploratory report for each retraining month."""

        def write_month_report(month: date) -> None:
            report.write_report(self.mart, *self.known_on(month), month, self.recipe)

        map_concurrently(
            self.mart.spark, write_month_report, filter(self.schedule.retrains, months)
        )

    def retrain(self, months: Sequence[date]) -> None:
        """Train and save a model for each retraining month."""
        training_dates = filter(self.schedule.retrains, months)
        training.retrain_for_dates(
            self.bank,
            self.known_on,
            self.schedule.first_month,
            training_dates,
            self.recipe,
        )

    def score(self, months: Sequence[date]) -> None:
        """Score each month that has an active model and feature rows."""
        target_months = self._open(months)
        scoring.score_months(
            target_months, self.mart.features, self.bank, self.mart.predictions
        )

    def monitor(self, months: Sequence[date]) -> None:
        """Write a record per scored month and backfill earlier records with late-arriving labels.

        When a past month is rerun, later runs are replayed for it to restore the metrics they had
        backfilled.
        """
        target_months = self._open(months)
        if not target_months or not self.mart.predictions.months():
            return
        run_months = sorted(
            {
                *target_months,
                *(
                    month
                    for month in self.mart.labels.months()
                    if month > min(target_months)
                ),
            }
        )
        scores = self.mart.predictions.read_up_to(max(target_months))
        labels = self.mart.labels.read_up_to(max(run_months))
        monitoring.write_monitoring_records(self.mart, scores, labels, target_months)
        monitoring.backfill_late_labels(self.mart, scores, labels, run_months)

    def publish(self, months: Sequence[date]) -> None:
        """Refresh the dashboard tables. They always cover every stored month."""
        monitoring.write_dashboard(self.mart, self.mart.predictions.read())

    def known_on(self, as_of: date) -> tuple[DataFrame, DataFrame]:
        """Read the features and labels as of a date, excluding columns added by later months."""
        return self.mart.features.read_up_to(as_of), self.mart.labels.read_up_to(as_of)

    def _open(self, months: Sequence[date]) -> list[date]:
        return [month for month in months if self.schedule.has_labels(month)]
