"""Table definitions and storage layout of the datamart."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lendwatch import schema
from lendwatch.sources.feeds import Feed
from lendwatch.sources.monthly import MonthlyTable

SILVER_SCHEMAS = {
    "attributes": schema.SILVER_ATTRIBUTES,
    "clickstream": schema.SILVER_CLICKSTREAM,
    "financials": schema.SILVER_FINANCIALS,
    "loan_types": schema.SILVER_LOAN_TYPES,
    "loan_ledger": schema.SILVER_LEDGER,
}


@dataclass(frozen=True)
class Datamart:
    """The tables under one root directory, on any file system that Spark supports.

    The bronze layer contains raw PII, so access to `<root>/bronze` should be restricted.
    """

    spark: SparkSession
    root: str

    def bronze(self, feed: Feed) -> MonthlyTable:
        """Return the bronze table holding a feed's raw data."""
        return self._table(f"bronze/{feed.name}", feed.bronze_schema)

    def silver(self, name: str) -> MonthlyTable:
        """Return a cleaned table by its name in `SILVER_SCHEMAS`."""
        has_extra_columns = name == "loan_types"
        return self._table(
            f"silver/{name}", SILVER_SCHEMAS[name], extra_columns=has_extra_columns
        )

    @property
    def labels(self) -> MonthlyTable:
        """Loan default labels, partitioned by the month the outcome became known."""
        return self._table("gold/labels", schema.LABELS)

    @property
    def features(self) -> MonthlyTable:
        """Model input features for each application."""
        return self._table("gold/features", schema.FEATURES, extra_columns=True)

    @property
    def predictions(self) -> MonthlyTable:
        """Each application's score and the model that produced it."""
        return self._table("gold/predictions", schema.PREDICTIONS, extra_columns=True)

    @property
    def monitoring(self) -> MonthlyTable:
        """Volume, stability and performance metrics, one row per scored month."""
        return self._table("gold/monitoring", schema.MONITORING)

    @property
    def governance(self) -> MonthlyTable:
        """Governed retraining decisions, one row per month."""
        return self._table("gold/governance", schema.GOVERNANCE)

    @property
    def selected_features(self) -> MonthlyTable:
        """Features chosen by a standalone feature selection run, most important first."""
        return self._by_training_date(
            "gold/selected_features", schema.SELECTED_FEATURES
        )

    @property
    def model_bank_folder(self) -> str:
        """Directory for saved models and their registry."""
        return f"{self.root}/model_bank"

    @property
    def dashboard_folder(self) -> str:
        """Directory for the monitoring dashboard's tables."""
        return f"{self.root}/reports/dashboard"

    @property
    def quarantine_folder(self) -> str:
        """Directory for raw rows that no monthly load ingests, with PII removed."""
        return f"{self.root}/reports/unloaded_rows"

    @property
    def progress_folder(self) -> str:
        """Directory that tracks completed backfill work."""
        return f"{self.root}/progress"

    def live_folder(self, name: str) -> str:
        """Return the path of a table maintained by a streaming query."""
        return f"{self.root}/live/{name}"

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.root}/stream_checkpoints/{name}"

    def vocabulary(self, feature: str) -> MonthlyTable:
        """Return the table of a feature's categories, frozen at each training date."""
        return self._by_training_date(f"gold/vocabularies/{feature}", schema.VOCABULARY)

    def training_table(self, table_schema: StructType) -> MonthlyTable:
        """Return the table of labelled input rows for each retraining run."""
        return self._by_training_date("gold/training_table", table_schema)

    def report_panel(self, name: str, table_schema: StructType) -> MonthlyTable:
        """Return an exploratory report table, partitioned by training date."""
        return self._by_training_date(f"reports/exploration/{name}", table_schema)

    def _table(
        self, path: str, table_schema: StructType, extra_columns: bool = False
    ) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.root}/{path}", table_schema, extra_columns
        )

    def _by_training_date(self, path: str, table_schema: StructType) -> MonthlyTable:
        root = f"{self.root}/{path}"
        return MonthlyTable(
            self.spark, root, table_schema, date_column=schema.TRAINING_DATE
        )
