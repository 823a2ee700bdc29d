"""Test that storage and model loading scale to many months or models at once."""

from datetime import timedelta

from lendwatch import schema
from lendwatch.models.linear import linear_models
from lendwatch.sources import wide
from lendwatch.sources.monthly import MonthlyTable
from tests.builders import FEB, JAN, make_df, collect_sorted


def test_column_limit_applies_per_month_in_multi_month_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide, "MAX_SMALL_ROWS", 2)
    table_schema = schema.struct(snapshot_date=schema.DATE)
    table = MonthlyTable(
        spark, str(tmp_path / "counts"), table_schema, extra_columns=True
    )
    rows = [(JAN, ["a", "b", "b"]), (FEB, ["c", "d"])]
    df = make_df(
        spark, f"snapshot_date date, {wide.COUNTED_NAMES_COLUMN} array<string>", rows
    )
    wide.overwrite_with_counts(table, df, [JAN, FEB])
    assert collect_sorted(table.read()) == [
        (JAN, 1, 2, None, None),
        (FEB, None, None, 1, 1),
    ]


def test_registry_supports_years_of_daily_models(spark):
    training_dates = [JAN + timedelta(days=n) for n in range(1_500)]
    registry_df = make_df(
        spark,
        "training_date date, model_name string, feature_cols array<string>, "
        "coefficients array<double>, intercept double",
        ((day, "daily", ["debt"], [1.0], 0.0) for day in reversed(training_dates)),
    )
    assert [
        model.training_date for model in linear_models(registry_df)
    ] == training_dates
