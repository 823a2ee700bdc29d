"""Resumable backfill over a range of months."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from lendwatch import schema
from lendwatch.frames import collect_small, create_local_df
from lendwatch.plans.monthly import ALL_STEPS, MonthlyRun, Steps
from lendwatch.schedule import month_range
from lendwatch.schema import MONTH
from lendwatch.session import map_concurrently
from lendwatch.sources import filesystem

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = schema.struct(
    stage=schema.STRING,
    snapshot_date=schema.DATE,
    attempt=schema.INT,
    finished_at=schema.TIMESTAMP,
)


@dataclass(frozen=True)
class ProgressLog:
    """Checkpoint log recording which attempt completed each stage and month.

    An entry is added only after the stage's output is fully written. Output without an entry is
    treated as incomplete and overwritten.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not filesystem.exists(self.spark, self.folder):
            return create_local_df(self.spark, [], PROGRESS_SCHEMA)
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def add(self, stage: str, months: Sequence[date], attempt: int) -> None:
        """Record completed months. Stages run concurrently, so each appends to its own folder."""
        common_fields = {
            "stage": stage,
            "attempt": attempt,
            "finished_at": datetime.now(UTC),
        }
        entries = create_local_df(
            self.spark,
            ({MONTH: month, **common_fields} for month in months),
            PROGRESS_SCHEMA,
        )
        entries.coalesce(1).write.parquet(f"{self.folder}/{stage}", mode="append")

    def finished_months(self, steps: Steps = ALL_STEPS) -> DataFrame:
        """Return the months that completed all `steps`, with the final attempt as `finished_by`."""
        stages = [stage for step in steps for stage in step]
        return (
            self.read()
            .filter(col("stage").isin(stages))
            .groupBy(MONTH)
            .agg(
                F.max("attempt").alias("finished_by"),
                count_distinct("stage").alias("stages"),
            )
            .filter(col("stages") == len(stages))
            .drop("stages")
        )


class BackfillAttempt:
    """A single backfill attempt. Earlier progress is recovered solely from the datamart."""

    def __init__(self, run: MonthlyRun, steps: Steps = ALL_STEPS) -> None:
        self._run, self._steps = run, steps
        self._log = ProgressLog(run.mart.spark, run.mart.progress_folder)
        entries = collect_small(self._log.read(), "progress entries")
        self._finished = {(entry.stage, entry[MONTH]) for entry in entries}
        self.number = 1 + max((entry.attempt for entry in entries), default=0)

    def complete(self, months: Sequence[date]) -> None:
        """Run the pending stages for a batch of months. All earlier months must be complete."""
        for step in self._steps:
            map_concurrently(
                self._run.mart.spark, lambda stage: self._finish(stage, months), step
            )

    def _finish(self, stage: str, months: Sequence[date]) -> None:
        pending = [month for month in months if (stage, month) not in self._finished]
        if not pending:
            return
        run_stage = self._run.stages[stage]
        try:
            run_stage(pending)
        except Exception as error:
            logger.warning("stage %s failed and is tried once more: %s", stage, error)
            run_stage(pending)
        self._log.add(stage, pending, self.number)
        self._finished.update((stage, month) for month in pending)
        logger.info("finished stage %s from %s to %s", stage, pending[0], pending[-1])


def backfill(
    run: MonthlyRun,
    first_month: date,
    last_month: date,
    steps: Steps = ALL_STEPS,
    months_per_batch: int | None = None,
) -> None:
    """Run `steps` for a range of months, skipping work completed by earlier attempts.

    By default all months form one batch, which reads each export once. Smaller batches read the
    exports more often, but lose less work if interrupted.
    """
    months = month_range(first_month, last_month)
    batch_size = months_per_batch or len(months)
    attempt = BackfillAttempt(run, steps)
    for start in range(0, len(months), batch_size):
        attempt.complete(months[start : start + batch_size])
