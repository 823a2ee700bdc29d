"""Build, score and monitor a loan-default datamart, or run a built-in job."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendwatch.models.classifiers import TrainingConfig
from lendwatch.models.linear import LinearModelRegistry, linear_models
from lendwatch.models.scoring import Registry
from lendwatch.operators.labels import STANDARD_DEFINITION, LabelDefinition
from lendwatch.operators.stability import DEFAULT_N_BINS
from lendwatch.plans import monitoring, overview, restatement, scoring, training
from lendwatch.plans.backfill import backfill
from lendwatch.plans.monthly import ALL_STEPS, DATA_STEPS, MonthlyRun, Steps
from lendwatch.queries.catalogue import discover_jobs
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule, month_range
from lendwatch.schema import MONTH
from lendwatch.session import build_session
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import Exports, get_feed
from lendwatch.sources.scratch import temporary_folder

Command = Callable[[Namespace], DataFrame | None]

STAGES = [stage for step in ALL_STEPS for stage in step]

MAX_DISPLAY_ROWS = 240


def _run_month(options: Namespace) -> None:
    """Run the pipeline for one month, from raw feeds to the dashboard."""
    _build_monthly_run(options).run(options.month, _steps(options))


def _backfill(options: Namespace) -> None:
    """Backfill a range of months, resuming where a previous run stopped."""
    run = _build_monthly_run(options)
    backfill(
        run, options.first, options.last, _steps(options), options.months_per_batch
    )


def _run_stage(options: Namespace) -> None:
    """Run a single stage for a month or a range of months."""
    _build_monthly_run(options).stages[options.stage](
        month_range(options.first, options.last)
    )


def _reload_ledger(options: Namespace) -> DataFrame:
    """Overwrite the ledger and labels for the given months from a corrected export."""
    run = _build_monthly_run(options)
    run.load_ledger(options.export, options.months)
    return overview.ledger_totals(run.mart, options.months).orderBy(MONTH)


def _restate_ledger(options: Namespace) -> DataFrame:
    """Reload a corrected ledger export, update features, scores and monitoring; show changes."""
    run = _build_monthly_run(options)
    changes_df = restatement.restate_ledger(
        run, _load_model_registry(run, options), options.export, options.months
    )
    return changes_df.orderBy(MONTH)


def _rescore(options: Namespace) -> DataFrame:
    """Rescore the given months using the currently active model for each."""
    run = _build_monthly_run(options)
    features = run.mart.features
    predictions = run.mart.predictions
    outcomes = scoring.score_months(
        options.months, features, _load_model_registry(run, options), predictions
    )
    return overview.rescoring_report(
        predictions, outcomes, options.psi_buckets
    ).orderBy(MONTH)


def _train(options: Namespace) -> DataFrame:
    """Train and save a model for any date, outside the schedule."""
    run = _build_monthly_run(options)
    training_date = options.training_date
    window = options.train_from, training_date
    return training.train_and_save(
        run.bank, *run.known_on(training_date), *window, run.recipe
    )


def _recompute_performance(options: Namespace) -> DataFrame:
    """Recompute performance metrics for every monitoring record using all labels."""
    mart = _build_monthly_run(options).mart
    recomputed_df = monitoring.recompute_performance(
        mart, mart.predictions.read(), mart.labels.read()
    )
    return recomputed_df.select(MONTH, "auc_before", "auc", "changed").orderBy(MONTH)


def _show_status(options: Namespace) -> DataFrame:
    """Show each stored month's volumes, model, stability and performance."""
    mart = _build_monthly_run(options).mart
    return overview.model_history(mart, mart.features.months()).orderBy(MONTH)


def _run_job(options: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    spark = build_session()
    # Job output may contain PII, so it is retained only if the user specifies a destination.
    with temporary_folder(spark) as scratch_dir:
        job_kwargs = (
            {"out_dir": options.out_dir or scratch_dir} if "out_dir" in options else {}
        )
        if getattr(options, "months", None):
            job_kwargs["months"] = options.months
        result = options.job(spark, options.tables, **job_kwargs)
        if options.save_to is None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        else:
            result.write.parquet(options.save_to)


def _build_monthly_run(options: Namespace) -> MonthlyRun:
    return MonthlyRun(
        Datamart(build_session(), options.mart),
        Exports(options.feeds, dict(options.feed), options.multiline),
        Schedule(first_month=options.train_from, labels_from=options.labels_from),
        LabelDefinition(options.mob, options.dpd),
        TrainingConfig(fit_partitions=options.fit_partitions),
    )


def _load_model_registry(run: MonthlyRun, options: Namespace) -> Registry:
    if options.linear_models is None:
        return run.bank
    return LinearModelRegistry(
        linear_models(run.mart.spark.read.parquet(options.linear_models))
    )


def _steps(options: Namespace) -> Steps:
    return DATA_STEPS if options.data_only else ALL_STEPS


def month_start(text: str) -> date:
    """Parse a month argument in yyyy-MM-01 format."""
    return month_range(date.fromisoformat(text))[0]


def feed_path(text: str) -> tuple[str, str]:
    """Parse a NAME=PATH argument into a feed name and export path."""
    name, path = text.split("=", 1)
    return get_feed(name).name, path


def _build_datamart_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--mart", required=True, help="the root folder of the datamart")
    parser.add_argument(
        "--feeds", help="the folder with <feed>.csv or <feed>.parquet exports"
    )
    parser.add_argument(
        "--feed",
        type=feed_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="the export of one feed, whatever it is called; may be repeated",
    )
    parser.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        help="whether quoted CSV values hold line breaks; found by an extra scan if not said",
    )
    parser.add_argument(
        "--fit-partitions", type=int, help="the tasks that share a model's fit"
    )
    for flag, arg_type, default, help_text in (
        (
            "--train-from",
            month_start,
            DEFAULT_SCHEDULE.first_month,
            "first month to train on",
        ),
        (
            "--labels-from",
            month_start,
            DEFAULT_SCHEDULE.labels_from,
            "first month with labels",
        ),
        (
            "--mob",
            int,
            STANDARD_DEFINITION.mob,
            "months on book at which a loan is labelled",
        ),
        ("--dpd", int, STANDARD_DEFINITION.dpd, "days past due that make a default"),
    ):
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"the {help_text} ({default})"
        )
    return parser


def _get_help_kwargs(func: Callable) -> dict[str, str]:
    description = inspect.getdoc(func)
    return {
        "help": description.splitlines()[0].replace("%", "%%"),
        "description": description,
    }


def _add_datamart_commands(
    add_command: Callable[[str, Command], ArgumentParser],
) -> None:
    month_parser = add_command("run-month", _run_month)
    month_parser.add_argument("month", type=month_start)

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("first", type=month_start)
    backfill_parser.add_argument("last", type=month_start)
    backfill_parser.add_argument(
        "--months-per-batch", type=int, help="all at once if omitted"
    )

    for subparser in (month_parser, backfill_parser):
        subparser.add_argument(
            "--data-only", action="store_true", help="stop after the features"
        )

    stage_parser = add_command("stage", _run_stage)
    stage_parser.add_argument("stage", choices=STAGES)
    stage_parser.add_argument("first", type=month_start)
    stage_parser.add_argument("last", type=month_start, nargs="?")

    restate_parser = add_command("restate-ledger", _restate_ledger)
    for subparser in (add_command("reload-ledger", _reload_ledger), restate_parser):
        subparser.add_argument("export")
        subparser.add_argument("months", type=month_start, nargs="+")

    rescore_parser = add_command("rescore", _rescore)
    rescore_parser.add_argument("months", type=month_start, nargs="+")
    rescore_parser.add_argument("--psi-buckets", type=int, default=DEFAULT_N_BINS)

    for subparser in (restate_parser, rescore_parser):
        subparser.add_argument(
            "--linear-models", help="a table of models to use, not the datamart's"
        )

    add_command("train", _train).add_argument("training_date", type=date.fromisoformat)
    add_command("repair-monitoring", _recompute_performance)
    add_command("status", _show_status)


def _add_job_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, job in discover_jobs().items():
        job_parser = subparsers.add_parser(name, **_get_help_kwargs(job))
        job_parser.add_argument("tables", help="the folder of input tables")
        job_parser.add_argument(
            "--save-to", help="a new folder for the result; printed if omitted"
        )
        job_params = inspect.signature(job).parameters
        if "out_dir" in job_params:
            job_parser.add_argument(
                "--out-dir", help="where to keep the tables that the job stores"
            )
        if "months" in job_params:
            job_parser.add_argument(
                "--months", type=month_start, nargs="+", help="only these months"
            )
        job_parser.set_defaults(command=_run_job, job=job)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="lendwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[_build_datamart_parser()], **_get_help_kwargs(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_datamart_commands(add_command)
    _add_job_commands(subparsers.add_parser("job", **_get_help_kwargs(_run_job)))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.command(options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
