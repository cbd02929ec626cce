"""Command-line interface. Run ``python -m tillwatch --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.text import NULL_TOKENS
from tillwatch.monitoring import run_monitoring
from tillwatch.plans import get_jobs
from tillwatch.rules import STANDARD_RULES, RuleSet
from tillwatch.session import start_session
from tillwatch.sources.output import Output
from tillwatch.sources.raw_folder import Dialect
from tillwatch.sources.scratch import scratch_scope

_JOB_OPTIONS = ("rules", "cut_off", "seed")


def _load_rules_file(path: str) -> RuleSet:
    return RuleSet.from_json(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Order-risk analytics for online shops."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    monitor = subparsers.add_parser(
        "monitor", help="score a raw folder and publish the five curated tables"
    )
    monitor.add_argument(
        "raw_dir", help="the folder with the eight CSV inputs and products.json"
    )
    monitor.add_argument(
        "--dashboard",
        action="store_true",
        help="also publish the twelve dashboard tables",
    )
    monitor.add_argument(
        "--memo",
        action="store_true",
        help="also publish the eight tables of the leadership memo",
    )
    monitor.add_argument(
        "--fractional-quantities",
        action="store_true",
        help="goods are sold in fractions of a unit",
    )
    monitor.add_argument(
        "--text-ids", action="store_true", help="ids are text, not numbers"
    )
    monitor.add_argument(
        "--missing-words",
        action="store_true",
        help="read NA, NULL and the like as missing",
    )
    monitor.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a pattern for times that aren't ISO",
    )
    monitor.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, which is faster",
    )

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument(
        "data_dir", help="the folder with shop_orders.parquet and the other tables"
    )
    run.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        help="for jobs that split the data at a date",
    )
    run.add_argument("--seed", type=int, help="for jobs that draw at random")

    for subparser, default_format in ((monitor, "csv"), (run, "parquet")):
        subparser.add_argument("out_dir", help="the folder to publish into")
        subparser.add_argument(
            "--rules",
            type=_load_rules_file,
            help="a JSON file with changes to the standard rules",
        )
        subparser.add_argument(
            "--format",
            choices=("csv", "parquet"),
            default=default_format,
            dest="file_format",
        )
    return parser


def _run_monitor_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dialect = Dialect(
        text_ids=args.text_ids,
        missing_words=NULL_TOKENS if args.missing_words else (),
        time_formats=args.time_format,
        multiline=not args.single_line,
        fractional_quantities=args.fractional_quantities,
    )
    rules = args.rules or STANDARD_RULES
    report_flags = {"dashboard": args.dashboard, "memo": args.memo}
    return run_monitoring(
        spark,
        args.raw_dir,
        args.out_dir,
        rules,
        dialect,
        args.file_format,
        **report_flags,
    ).totals


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    job_params = inspect.signature(get_jobs()[args.job]).parameters
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported_flags := [
        f"--{name.replace('_', '-')}" for name in options if name not in job_params
    ]:
        raise SystemExit(f"{args.job} doesn't take {', '.join(unsupported_flags)}")
    return {**options, "out_dir": args.out_dir} if "out_dir" in job_params else options


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "monitor":
        _run_monitor_command(start_session(), args).show(truncate=False)
    else:
        options = _get_job_options(args)
        spark = start_session()
        with scratch_scope(spark):
            result = get_jobs()[args.job](spark, args.data_dir, **options)
            Output(spark, args.out_dir, args.file_format).publish(
                f"results/{args.job}", result
            ).show()
