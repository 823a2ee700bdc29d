"""Check that results are unchanged when Spark retries tasks that fail mid-partition."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sin, sqrt, when

from lendwatch.operators.moments import feature_moments
from lendwatch.operators.ordering import with_row_numbers
from lendwatch.operators.skew import salted_join
from lendwatch.sources.monthly import MonthlyTable
from tests.builders import FEB, JAN, collect_sorted
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark) -> DataFrame:
    id_col = col("id")
    return spark.range(0, 900, numPartitions=3).withColumns(
        {
            "key": when(id_col % 3 == 0, 0).otherwise(id_col),
            "snapshot_date": when(id_col % 2 == 0, JAN).otherwise(FEB),
            "features": array(sqrt(id_col), sin(id_col)),
        }
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of a task")
            yield batch.slice(100)

    return df.mapInArrow(inject_failure, df.schema)


def test_retried_write_does_not_lose_or_duplicate_rows(spark, rows, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"), rows.schema)
    table.replace(fail_first_task_attempt(rows), [JAN, FEB])
    assert_same_rows(table.read(), rows)


def test_salted_join_matches_unsalted_join_after_retry(spark, rows):
    lookup_df = spark.range(500).toDF("key")
    joined_df = salted_join(
        [fail_first_task_attempt(rows)], ["key"], lookup_df, "inner", rows_per_slice=50
    )
    assert_same_rows(joined_df, rows.join(lookup_df, "key"))


def test_row_numbers_are_contiguous_after_retry(rows):
    numbered_df, _ = with_row_numbers(fail_first_task_attempt(rows), ["key"])
    assert collect_sorted(numbered_df, "row_position") == [
        (position,) for position in range(1, 901)
    ]


def test_feature_moments_count_each_row_once_after_retry(rows):
    retried, expected = (
        feature_moments(df, 2) for df in (fail_first_task_attempt(rows), rows)
    )
    assert retried.n_rows == 900
    np.testing.assert_allclose(retried.scatter, expected.scatter)
