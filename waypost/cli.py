"""Run the flight and post jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from waypost.catalog import reports
from waypost.plans.dashboard import build_dashboard
from waypost.plans.delay_models import run_delay_study
from waypost.plans.documents import load_post_documents
from waypost.plans.export import read_export, read_missing_values, write_clean_export
from waypost.plans.post_study import WORD_LISTS, build_post_study
from waypost.plans.timelines import refresh_timeline
from waypost.session import build_session
from waypost.sources.languages import load_default_stop_words
from waypost.sources.tables import BATCH_BYTES, read_table
from waypost.sources.versions import publish_table
from waypost.streaming.capture import capture_feed
from waypost.streaming.feed import REGIONS

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in reports().items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waypost").setLevel(logging.INFO)
    args.job(build_session(f"waypost {args.command}"), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a directory of Parquet tables."""
    report = reports()[args.name]
    for setting in inspect.getfullargspec(report).kwonlyargs:
        if setting.endswith("_dir") and not args.settings.get(setting):
            log.warning(
                "without the setting %r, what %s stores is not kept", setting, args.name
            )
    result = report(spark, args.data_dir, **args.settings)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show()


def _delay_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and evaluate both delay models on flight CSV files."""
    run_delay_study(spark, args.source, clock_mode=args.clock_mode).show()


def _clean_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop personal data columns and posts without coordinates from export CSV files."""
    print(
        write_clean_export(read_export(spark, args.source, args.encoding), args.output)
    )
    read_missing_values(spark, args.output).show()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the dashboard tables from export CSV files."""
    stop_words = (
        spark.read.parquet(args.stop_words)
        if args.stop_words
        else load_default_stop_words(spark)
    )
    export_df = read_export(spark, args.source, args.encoding)
    build_dashboard(export_df, stop_words, args.output, args.start, args.end).show()


def _refresh_timeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of export CSV files into the stored per-minute counts."""
    export_df = read_export(spark, args.source, args.encoding)
    print(
        "merged"
        if refresh_timeline(export_df, args.delivery, args.output)
        else "merged before"
    )


def _load_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten a directory of JSON posts into a single Parquet table."""
    publish_table(load_post_documents(spark, args.source), args.output)


def _post_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write language, reach, time, word and sentiment tables for a directory of JSON posts."""
    word_lists = (read_table(spark, args.word_lists, name) for name in WORD_LISTS)
    build_post_study(spark, args.source, *word_lists, args.output).show(truncate=False)


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a region's posts from a landing directory of feed files."""
    capture_feed(
        spark,
        args.source,
        REGIONS[args.region],
        args.output,
        file_format=args.format,
        bytes_per_batch=args.bytes_per_batch,
        every=args.every,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waypost", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, job: Job, *positionals: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        return command

    report = add_command("report", _report)
    report.add_argument("name", choices=reports(), metavar="name")
    report.add_argument("data_dir")
    report.add_argument(
        "--settings", type=json.loads, default={}, help="keyword arguments as JSON"
    )
    report.add_argument(
        "--output", help="publish the result here instead of showing its start"
    )

    delay_study = add_command("delay-study", _delay_study, "source")
    delay_study.add_argument(
        "--clock-mode", choices=["clock", "overlap"], default="clock"
    )
    add_command("post-study", _post_study, "source", "word_lists", "output")
    add_command("load-documents", _load_documents, "source", "output")

    clean = add_command("clean-export", _clean_export, "source", "output")
    refresh = add_command(
        "refresh-timeline", _refresh_timeline, "source", "output", "delivery"
    )
    dashboard = add_command("dashboard", _dashboard, "source", "output")
    dashboard.add_argument(
        "--stop-words", help="a Parquet table to use instead of Spark's lists"
    )
    dashboard.add_argument("--start", help="the timeline's first day")
    dashboard.add_argument("--end", help="the timeline's last day")
    for command in (clean, refresh, dashboard):
        command.add_argument("--encoding", default="UTF-8")

    capture = add_command("capture", _capture, "source", "output")
    capture.add_argument("--region", choices=REGIONS, default="peninsula")
    capture.add_argument("--format", choices=["parquet", "text"], default="parquet")
    capture.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    capture.add_argument("--bytes-per-batch", type=int, default=BATCH_BYTES)
    return parser
