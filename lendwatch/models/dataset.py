"""Build training and holdout datasets from features and labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when, xxhash64

from lendwatch.functions.numeric import zero_filled_array
from lendwatch.operators.matrix import get_feature_names
from lendwatch.operators.ordering import with_row_numbers
from lendwatch.operators.skew import salted_join
from lendwatch.schema import APPLICATION_KEY, CUSTOMER, LOAN, MONTH
from lendwatch.sources.scratch import materialize

TRAIN_PERCENT = 80
TRAIN, TEST = "train", "test"

TIME_ORDER = (MONTH, CUSTOMER, "label_date", LOAN, "label")

# Training takes hundreds of short passes, so small datasets use few partitions. The partition
# count grows with the square root of the row count, then linearly from about 60 million rows.
MAX_SINGLE_PARTITION_ROWS = 4_000
MAX_ROWS_PER_PARTITION = 500_000


class EmptyWindowError(ValueError):
    """Raised when a training window contains no features or no labels."""


@dataclass(frozen=True)
class Examples:
    """A dataset with a `label` column and a `features` array whose elements match `names`."""

    rows: DataFrame
    names: tuple[str, ...]
    n_negative: int
    n_positive: int

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.n_negative + self.n_positive

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as training and evaluation require."""
        return self.n_negative > 0 and self.n_positive > 0

    def only(self, names: Sequence[str]) -> "Examples":
        """Select the named features, in the given order."""
        elements_sql = ", ".join(
            f"features[{self.names.index(name)}]" for name in names
        )
        df = self.rows.withColumn("features", expr(f"array({elements_sql})"))
        return replace(self, rows=df, names=tuple(names))

    def arranged_by(self, unique_key: str, partitions: int | None = None) -> "Examples":
        """Repartition and sort by `unique_key` for a deterministic layout, then checkpoint.

        Random forests sample per partition, so a seed alone does not make training reproducible.
        By default, `partitions` is derived from the row count.
        """
        partitions = partitions or max(
            1,
            math.ceil(math.sqrt(self.size / MAX_SINGLE_PARTITION_ROWS)),
            math.ceil(self.size / MAX_ROWS_PER_PARTITION),
        )
        repartitioned = self.rows.repartition(
            partitions, unique_key
        ).sortWithinPartitions(unique_key)
        return replace(
            self, rows=materialize(repartitioned.select("label", "features"))
        )

    def vectors(self) -> DataFrame:
        """Return the rows with `features` converted to a Spark ML vector."""
        return self.rows.withColumn("features", array_to_vector("features"))


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows dated between `start` and `end`, inclusive."""
    return df.filter(col(MONTH).between(start, end))


def select_training_window(
    features: DataFrame, labels: DataFrame, start: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Filter features and labels to a date range. Raise `EmptyWindowError` if either is empty."""
    filtered = {
        "features": filter_date_range(features, start, end),
        "labels": filter_date_range(labels, start, end),
    }
    for name, df in filtered.items():
        if df.isEmpty():
            raise EmptyWindowError(f"there are no {name} from {start} to {end}")
    return filtered["features"], filtered["labels"]


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each feature row to all of its customer's labels, adding `loan_id` and `label_date`."""
    loan_labels = labels.select(CUSTOMER, LOAN, col(MONTH).alias("label_date"), "label")
    join_inputs = [
        df.dropna(subset=CUSTOMER) for df in (features.drop(LOAN), loan_labels)
    ]
    return salted_join(join_inputs, [CUSTOMER])


def build_model_matrix(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Assemble numeric features into one array, fill missing values with 0 and join the labels."""
    feature_array = zero_filled_array(get_feature_names(features), features.columns)
    labelled = join_labels(
        features.select(*APPLICATION_KEY, feature_array.alias("features")), labels
    )
    return labelled.select(*APPLICATION_KEY, LOAN, "label_date", "label", "features")


def split_chronologically(labelled: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a chronological `row_position`, and `split`: train for the earliest 80%, else test."""
    numbered, n_rows = with_row_numbers(labelled, [*TIME_ORDER, *tie_breakers])
    is_train = col("row_position") <= n_rows * TRAIN_PERCENT // 100
    return numbered.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def train_holdout_split(
    features: DataFrame, labels: DataFrame, partitions: int | None = None
) -> tuple[Examples, Examples]:
    """Join features to labels and split them chronologically into training and holdout sets."""
    # Break ties by feature hash. Casting to float masks rounding noise from parallel sums.
    feature_hash = xxhash64(col("features").try_cast("array<float>"))
    labelled = split_chronologically(
        build_model_matrix(features, labels).withColumn("content", feature_hash),
        "content",
    )
    counts = {
        (row.split, row.label): row.n
        for row in _class_counts(labelled, "split").collect()
    }

    def get_split(split: str) -> Examples:
        df = labelled.filter(col("split") == split).drop("split", "content")
        class_sizes = (counts.get((split, label), 0) for label in (0, 1))
        return Examples(df, get_feature_names(features), *class_sizes)

    return get_split(TRAIN).arranged_by("row_position", partitions), get_split(TEST)


def build_observation_examples(
    observations: DataFrame, partitions: int | None = None
) -> Examples:
    """Build a training set from a labelled wide table with one row per customer."""
    names = get_feature_names(observations)
    df = observations.select(
        CUSTOMER, "label", zero_filled_array(names, names).alias("features")
    )
    counts = {row.label: row.n for row in _class_counts(df).collect()}
    examples = Examples(df, names, counts.get(0, 0), counts.get(1, 0))
    return examples.arranged_by(CUSTOMER, partitions)


def _class_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "label").agg(count("*").alias("n"))
