"""Statistics for the feature store join, computed without executing the join.

A customer with `a` attribute rows and `f` financial rows in a month gets a*f*f feature rows, since
there is one loan type row per financial row. Each source row is weighted by the number of feature
rows it would appear in, so the cost stays linear regardless of duplicate join keys.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lendwatch.frames import union_all
from lendwatch.operators.skew import salted_join
from lendwatch.schema import APPLICATION_KEY, CUSTOMER, MONTH


def _union_sources(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    return union_all(
        [
            attributes.withColumn("is_attributes", lit(True)),
            financials.withColumn("is_attributes", lit(False)),
        ]
    )


def _count_rows_per_key(unioned: DataFrame) -> DataFrame:
    is_attributes = col("is_attributes")
    return unioned.groupBy(*APPLICATION_KEY).agg(
        count_if(is_attributes).alias("a"), count_if(~is_attributes).alias("f")
    )


def join_coverage(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Count the matched, unmatched and duplicated applicants in the join, per month."""
    a = col("a")
    f = col("f")
    has_id = col(CUSTOMER).isNotNull()
    in_both = has_id & (a > 0) & (f > 0)
    return (
        _count_rows_per_key(_union_sources(attributes, financials))
        .groupBy(MONTH)
        .agg(
            count_if(in_both).alias("n_both"),
            count_if(has_id & (f == 0)).alias("n_attributes_only"),
            count_if(has_id & (a == 0)).alias("n_financials_only"),
            count_if(in_both & ((a > 1) | (f > 1))).alias("n_repeated"),
            F.sum(when(has_id, a * f * f).otherwise(0)).alias("n_joined_rows"),
            F.sum(when(has_id, 0).otherwise(a + f)).alias("n_null_ids"),
        )
    )


def unpivot_joined_columns(
    attributes: DataFrame, financials: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Unpivot `columns` of the joined rows to `snapshot_date`, `column_name`, `value`, `weight`."""
    unioned = _union_sources(attributes, financials).dropna(subset=CUSTOMER)
    a = col("a")
    f = col("f")
    is_attributes = col("is_attributes")
    matched = _count_rows_per_key(unioned).filter((a > 0) & (f > 0))
    weighted = salted_join(
        [unioned], APPLICATION_KEY, lookup=matched, how="inner"
    ).withColumn("weight", when(is_attributes, f * f).otherwise(a * f))
    id_columns = [MONTH, "weight", "is_attributes"]
    unpivoted = weighted.unpivot(id_columns, list(columns), "column_name", "value")
    source_values = unpivoted.filter(
        col("column_name").isin(attributes.columns) == is_attributes
    )
    return source_values.drop("is_attributes")
