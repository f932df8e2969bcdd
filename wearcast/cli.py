"""The command line: one scheduled task or one ready-made job per call."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wearcast.catalog import discover_jobs
from wearcast.errors import WearcastError
from wearcast.layout import WORKBOOK_LAYOUT, FeatureSettings, Holdout, Layout
from wearcast.operators.evaluation import DEFAULT_CLASS_LABELS, ClassLabels
from wearcast.plans.tasks import TASKS, run_task
from wearcast.plans.workbooks import load_current_readings
from wearcast.session import build_session
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.workbooks import read_workbook_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. ``argv`` defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(spark, options).show(truncate=30)
    except WearcastError as error:
        parser.exit(1, f"{error}\n")


def _run_task(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    features = FeatureSettings(
        *(getattr(options, field.name) for field in fields(FeatureSettings))
    )
    if options.workbooks:
        uploads = read_workbook_files(spark, options.workbooks)
        readings = load_current_readings(uploads, options.output, infer=True)
        if readings.isEmpty():
            raise WearcastError(
                f"No spreadsheet in {options.workbooks} holds any readings"
            )
        layout = Layout.infer(
            readings, WORKBOOK_LAYOUT.series, features=features, trusted_order=True
        )
    else:
        readings = spark.read.parquet(options.readings)
        roles = {
            "order": options.order,
            "regime": tuple(options.regime),
            "fail": options.fail,
        }
        layout = Layout.infer(readings, options.series, features=features, **roles)
    holdout = Holdout(options.test_share, options.seed, options.hold_out_latest)
    task_kwargs = {"holdout": holdout, "captions": ClassLabels(*options.captions)}
    return run_task(options.name, readings, layout, options.output, **task_kwargs)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    if options.redo and "redo" not in job_params:
        raise WearcastError(f"{options.name} has no dates to redo")
    optional_kwargs = {"output_dir": options.output, "redo": options.redo}
    job_kwargs = {
        name: value for name, value in optional_kwargs.items() if name in job_params
    }
    result = job(spark, options.data, **job_kwargs)
    return VersionedTable(spark, f"{options.output}/results/{options.name}").replace(
        result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wearcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made jobs")

    task_parser = subparsers.add_parser(
        "task", help="train, predict or evaluate on any table of readings"
    )
    task_parser.set_defaults(action=_run_task)
    task_parser.add_argument("name", choices=TASKS)
    source_group = task_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--readings", help="a Parquet table")
    source_group.add_argument(
        "--workbooks", help="a folder of .xlsx files, each the log of one machine"
    )
    task_parser.add_argument(
        "--output", required=True, help="the folder for the model and all results"
    )
    column_group = task_parser.add_argument_group(
        "columns of --readings; other floating-point ones are sensors"
    )
    column_group.add_argument(
        "--series", nargs="*", default=["asset_id"], help="none for a single log"
    )
    column_group.add_argument(
        "--order", default=Layout.order, help="a number or timestamp that rises"
    )
    column_group.add_argument(
        "--regime", nargs="+", default=Layout.regime, help="the operator settings"
    )
    column_group.add_argument(
        "--fail", default=Layout.fail, help="whether the machine was failing"
    )
    training_group = task_parser.add_argument_group(
        "settings of train; the saved model records them"
    )
    for setting in fields(FeatureSettings):
        flag = "--" + setting.name.replace("_", "-")
        default = setting.default
        training_group.add_argument(
            flag, type=type(default), default=default, help=f"({default})"
        )
    training_group.add_argument("--test-share", type=float, default=Holdout.test_share)
    training_group.add_argument("--seed", type=int, default=Holdout.seed)
    training_group.add_argument(
        "--hold-out-latest", metavar="COLUMN", help="test on the latest by this"
    )
    task_parser.add_argument(
        "--captions",
        nargs=2,
        default=DEFAULT_CLASS_LABELS,
        metavar=("CLASS_1", "CLASS_0"),
    )

    job_parser = subparsers.add_parser(
        "run", help="run a ready-made job and store its result"
    )
    job_parser.set_defaults(action=_run_job)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    job_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables and state"
    )
    job_parser.add_argument(
        "--redo", nargs="+", type=date.fromisoformat, default=(), metavar="DATE"
    )
    return parser
