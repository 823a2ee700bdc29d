"""Unpivot the numeric columns of a wide feature table to long format.

Statistics for dozens of columns are computed by grouping the unpivoted values by feature position.
This takes one small aggregation, combined map-side before the shuffle, regardless of table width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import NumericType

from lendwatch.functions.names import string_array_literal
from lendwatch.functions.numeric import column_array, zero_filled
from lendwatch.schema import CUSTOMER, LOAN

NON_FEATURE_COLUMNS = (CUSTOMER, LOAN, "label")


def get_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return the numeric column names in schema order, excluding IDs and the label."""
    return tuple(
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NON_FEATURE_COLUMNS
    )


def unpivot_raw_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per input row and feature: `id_columns`, zero-based `position` and `value`."""
    values = column_array(get_feature_names(df), df.columns)
    return df.select(*id_columns, posexplode(values).alias("position", "value"))


def feature_cells(df: DataFrame, *id_columns: str) -> DataFrame:
    """Apply `unpivot_raw_features` and fill null and NaN with 0 to match the model input."""
    return unpivot_raw_features(df, *id_columns).withColumn(
        "value", zero_filled(col("value"))
    )


def feature_name_at_position(names: Sequence[str]) -> Column:
    """Return a `feature` column that looks up the feature name by `position`."""
    return string_array_literal(names)[col("position")].alias("feature")
