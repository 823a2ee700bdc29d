"""End-to-end tests from CSV exports: monthly runs, backfills, failure recovery and the CLI."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lendwatch import cli
from lendwatch.operators.labels import LabelDefinition
from lendwatch.plans import gold, overview, restatement
from lendwatch.plans.backfill import backfill
from lendwatch.plans.monthly import DATA_STEPS, MonthlyRun
from lendwatch.queries.catalogue import discover_jobs
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule, month_range
from lendwatch.schema import MONTH
from lendwatch.sources.datamart import SILVER_SCHEMAS, Datamart
from lendwatch.sources.feeds import LEDGER, Exports
from lendwatch.sources.monthly import MonthNotBuiltError
from lendwatch.sources.scratch import get_shared_folder
from tests import builders
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    MAY,
    QUICK_RECIPE,
    write_csv_feeds,
    files_in,
    collect_sorted,
)
from tests.comparison import assert_same_rows

MONTHS = month_range(JAN, MAY)


def make_monthly_run(spark, mart_dir, feeds_dir) -> MonthlyRun:
    """Create a run with a one-month label horizon and retraining in March and April."""
    schedule = Schedule(JAN, MAY, labels_from=FEB, retrain_in=(3, 4))
    mart = Datamart(spark, str(mart_dir))
    return MonthlyRun(mart, feeds_dir, schedule, LabelDefinition(mob=1), QUICK_RECIPE)


def assert_same_data(actual: Datamart, expected: Datamart, months) -> None:
    for name in SILVER_SCHEMAS:
        assert_same_rows(
            actual.silver(name).read(months), expected.silver(name).read(months)
        )
    assert_same_rows(actual.labels.read(months), expected.labels.read(months))
    assert_same_rows(actual.features.read(months), expected.features.read(months))


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_csv_feeds(tmp_path_factory.mktemp("exports"), MAY)


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory, exports) -> MonthlyRun:
    run = make_monthly_run(spark, tmp_path_factory.mktemp("backfilled"), exports)
    backfill(run, JAN, MAY)
    return run


def test_default_schedule_retrains_three_times():
    assert len(DEFAULT_SCHEDULE.months) == 24
    expected = [date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)]
    assert DEFAULT_SCHEDULE.retraining_dates == expected


@pytest.mark.parametrize("bounds", [(date(2023, 1, 2),), (FEB, JAN)])
def test_month_range_rejects_mid_month_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        month_range(*bounds)


def test_backfill_starts_each_stage_on_schedule(backfilled):
    history_df = overview.model_history(backfilled.mart, MONTHS).selectExpr(
        MONTH,
        "n_labels",
        "training_date",
        "n_predictions",
        "isnotnull(psi)",
        "isnotnull(auc)",
    )
    assert collect_sorted(history_df) == [
        (JAN, 0, None, 0, False, False),
        (FEB, 40, None, 0, False, False),
        (MAR, 40, MAR, 40, False, True),
        (APR, 40, APR, 40, True, True),
        (MAY, 40, APR, 40, True, False),
    ]


def test_backfill_matches_point_in_time_monthly_runs(spark, tmp_path, backfilled):
    for month in MONTHS:
        run = make_monthly_run(
            spark, tmp_path / "mart", write_csv_feeds(tmp_path / str(month), month)
        )
        run.run(month)
    assert_same_data(run.mart, backfilled.mart, MONTHS)
    assert_same_rows(run.mart.predictions.read(), backfilled.mart.predictions.read())
    assert_same_rows(run.mart.monitoring.read(), backfilled.mart.monitoring.read())


def test_rerunning_completed_backfill_is_noop(backfilled):
    files_before = files_in(backfilled.mart.root)
    backfill(replace(backfilled, exports=Exports()), JAN, MAY)
    assert files_in(backfilled.mart.root) == files_before


def test_rerunning_old_month_preserves_metrics_from_later_runs(
    spark, tmp_path, backfilled
):
    run = make_monthly_run(
        spark, shutil.copytree(backfilled.mart.root, tmp_path / "mart"), Exports()
    )
    run.run(MAR, [["scoring"], ["monitoring"]])
    assert run.mart.monitoring.read([MAR]).first().labels_as_of == APR
    assert_same_rows(run.mart.monitoring.read(), backfilled.mart.monitoring.read())


@pytest.mark.parametrize(
    ("expired", "stage"),
    [
        ("bronze", "silver"),
        ("loan_ledger", "labels"),
        ("attributes", "features"),
        ("clickstream", "features"),
        ("features", "scoring"),
    ],
)
def test_stage_with_missing_input_fails_and_preserves_output(
    spark, tmp_path, backfilled, expired, stage
):
    shutil.copytree(
        backfilled.mart.root, tmp_path / "mart", ignore=shutil.ignore_patterns(expired)
    )
    run = make_monthly_run(spark, tmp_path / "mart", Exports())
    files_before = files_in(run.mart.root)
    with pytest.raises(MonthNotBuiltError):
        run.stages[stage]([APR])
    assert files_in(run.mart.root) == files_before


def test_restatement_matches_full_rebuild(spark, tmp_path, backfilled):
    corrected_path = tmp_path / "any name.txt"
    lines = (
        Path(backfilled.exports, f"{LEDGER.name}.csv")
        .read_text()
        .splitlines(keepends=True)
    )
    removed_lines = [line for line in lines if line.endswith(f"{APR}\n")][::2]
    corrected_path.write_text(
        "".join(line for line in lines if line not in removed_lines)
    )
    exports = Exports(backfilled.exports, {LEDGER.name: str(corrected_path)})
    fresh_run = make_monthly_run(spark, tmp_path / "fresh", exports)
    backfill(fresh_run, JAN, MAY, DATA_STEPS)
    restatement.score_and_monitor(fresh_run.mart, backfilled.bank, MONTHS)

    run = make_monthly_run(
        spark, shutil.copytree(backfilled.mart.root, tmp_path / "mart"), Exports()
    )
    tables = run.mart.features, run.mart.predictions
    unaffected_dirs = [
        run.mart.silver("attributes").root,
        *(table.folder(MAR) for table in tables),
    ]
    files_before = list(map(files_in, unaffected_dirs))
    changes_df = restatement.restate_ledger(run, run.bank, str(corrected_path), [APR])
    assert list(map(files_in, unaffected_dirs)) == files_before
    assert_same_data(run.mart, fresh_run.mart, MONTHS)
    assert_same_rows(run.mart.predictions.read(), fresh_run.mart.predictions.read())
    assert_same_rows(run.mart.monitoring.read(), fresh_run.mart.monitoring.read())
    original_df = backfilled.mart.monitoring.read()
    assert collect_sorted(changes_df, MONTH, "auc_before") == collect_sorted(
        original_df, MONTH, "auc"
    )


def test_resumed_backfill_matches_uninterrupted_backfill(
    spark, tmp_path, backfilled, monkeypatch
):
    run = make_monthly_run(spark, tmp_path, backfilled.exports)
    write_features, failures = gold.write_features, []

    def fail_three_times_in_march(mart, feeds, months):
        if MAR not in months or len(failures) == 3:
            return write_features(mart, feeds, months)
        failures.append(months)
        mart.features.replace(feeds.attributes.drop("occupation").limit(3), months)
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(gold, "write_features", fail_three_times_in_march)
    with pytest.raises(ConnectionError):
        backfill(run, JAN, MAR, DATA_STEPS, months_per_batch=2)
    assert len(failures) == 2
    completed_files = (
        files_in(run.mart.root).items()
        - files_in(run.mart.features.folder(MAR)).items()
    )

    backfill(run, JAN, MAR, DATA_STEPS)
    assert completed_files <= files_in(run.mart.root).items()
    progress_df = overview.get_backfill_progress(run.mart, [JAN, FEB, MAR])
    assert collect_sorted(progress_df, MONTH, "finished_by") == [
        (JAN, 1),
        (FEB, 1),
        (MAR, 2),
    ]
    assert_same_data(run.mart, backfilled.mart, [JAN, FEB, MAR])


def test_cli_builds_reloads_and_reports_status(
    spark, mart, exports, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        common_args = (
            "--mart",
            mart.root,
            "--feeds",
            exports,
            "--mob",
            1,
            "--labels-from",
            FEB,
        )
        cli.main([str(arg) for arg in (*args, *common_args)])

    run_cli("backfill", JAN, MAR, "--data-only")
    run_cli("run-month", APR)
    corrected_row = {"snapshot_date": FEB, "installment_num": 1}
    out_of_range_row = {**corrected_row, "snapshot_date": APR}
    resend_path = builders.write_csv(
        tmp_path / "resend.csv", LEDGER.columns, [corrected_row, out_of_range_row]
    )
    run_cli("reload-ledger", resend_path, FEB, MAR)
    assert collect_sorted(mart.labels.read().groupBy(MONTH).count()) == [
        (FEB, 1),
        (APR, 40),
    ]

    run_cli("stage", "bronze", MAY)
    assert mart.bronze(LEDGER).months() == MONTHS
    run_cli(
        "stage",
        "bronze",
        APR,
        "--feed",
        f"{LEDGER.name}={resend_path}",
        "--no-multiline",
    )
    assert collect_sorted(mart.bronze(LEDGER).read([APR]), "source_file") == [
        ("resend.csv",)
    ]
    run_cli("rescore", APR)
    assert "no_model" in capsys.readouterr().out
    run_cli("status")
    assert capsys.readouterr().out.count("|2023-") == 4


def test_job_saves_result_and_fails_if_output_exists(
    spark, small_data_dir, mart, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    args = ["job", "run_calendar", small_data_dir, "--save-to", mart.root]
    cli.main(args)
    assert spark.read.parquet(mart.root).count() == 24
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)


def test_job_persists_tables_only_when_out_dir_is_set(
    spark, small_data_dir, mart, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    args = ["job", "batch_scoring", small_data_dir, "--months", "2024-03-01"]
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    files_before = files_in(shared_dir)
    cli.main(args)
    assert files_in(shared_dir) == files_before
    cli.main([*args, "--out-dir", mart.root])
    assert mart.predictions.months() == [date(2024, 3, 1)]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_rejects_mid_month_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run-month", "2023-01-15", "--mart", "unused"])
    assert "2023-01-15" in capsys.readouterr().err
