"""Command-line interface. Invalid arguments exit with status 2 before Spark starts."""

import argparse
import inspect
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tardigrid import catalog
from tardigrid.plans.questions import (
    CLOCK_MODES,
    DEFAULT_QUERY_CONFIG,
    MODES,
    QueryConfig,
    query_captures,
    query_reports,
)
from tardigrid.session import build_session
from tardigrid.sinks.console import print_rows
from tardigrid.sinks.tables import write_table
from tardigrid.sources.captures import stream_capture_folder
from tardigrid.sources.feeds import (
    read_capture_feed,
    read_kafka_feed,
    socket_feed,
    read_table_feed,
)
from tardigrid.sources.tables import read_typed_reports
from tardigrid.streaming.capture import CaptureIngest, FeedRecorder
from tardigrid.streaming.job import TRIGGER_INTERVAL, await_all
from tardigrid.streaming.questions import LiveQueryRunner


def _build_query_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "-m", "--mode", required=True, choices=MODES, help="the question"
    )
    options.add_argument(
        "--lookback-seconds",
        type=int,
        default=DEFAULT_QUERY_CONFIG.lookback_ms // 1000,
        help="how long a report counts as recent (default: %(default)s)",
    )
    options.add_argument(
        "--stalest",
        action="store_true",
        help="for avganntime: take the vehicles silent longest, not those heard last",
    )
    options.add_argument(
        "--distinct-times",
        action="store_true",
        help="for avganntime: ignore repeated times",
    )
    return options


def _build_feed_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group()
    source.add_argument(
        "--host", default="localhost", help="read lines from this TCP host"
    )
    source.add_argument(
        "--captures", metavar="FOLDER", help="watch a folder of capture files"
    )
    source.add_argument(
        "--feed-table", metavar="PATH", help="follow a Parquet table of feed lines"
    )
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="follow a topic"
    )
    options.add_argument(
        "--port", type=int, default=9999, help="the host's (default: %(default)s)"
    )
    return options


def _build_trigger_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    trigger = options.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval",
        default=TRIGGER_INTERVAL,
        help="time between triggers (default: %(default)s)",
    )
    trigger.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    return options


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tardigrid", description="Analyse vehicle reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    query_options = _build_query_options()
    feed_options = _build_feed_options()
    trigger_options = _build_trigger_options()

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        return subparser

    answer = add_command("answer", _run_batch_query, query_options)
    source = answer.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", metavar="FOLDER", help="the capture files")
    source.add_argument(
        "--table", metavar="PATH", help="a typed table, which needs no parsing"
    )
    answer.add_argument(
        "--output", metavar="PATH", help="also write all rows as a new table"
    )

    follow = add_command(
        "follow", _run_streaming_query, query_options, feed_options, trigger_options
    )
    follow.add_argument(
        "--output", metavar="FOLDER", help="keep answers and progress here"
    )
    follow.add_argument(
        "--clock",
        choices=CLOCK_MODES,
        default=DEFAULT_QUERY_CONFIG.clock,
        help="what counts as now: the newest report, the latest arrival or the first arrival",
    )
    follow.add_argument(
        "--remember-seconds",
        type=int,
        help="for north: forget a sighting after this long (default: never)",
    )

    record = add_command("record", _record_feed, feed_options, trigger_options)
    record.add_argument(
        "--output", required=True, metavar="FOLDER", help="files and progress"
    )

    ingest = add_command("ingest", _ingest_captures, trigger_options)
    ingest.add_argument(
        "--input", required=True, metavar="FOLDER", help="where capture files land"
    )
    ingest.add_argument(
        "--output", required=True, metavar="FOLDER", help="tables and progress"
    )

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=catalog.jobs(), metavar="JOB", help="see the jobs command"
    )
    run.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the raw tables"
    )
    run.add_argument(
        "--output", metavar="PATH", help="keep what the job writes, or its result"
    )

    add_command("jobs", _list_jobs)
    return parser


def _rules(arguments: argparse.Namespace, **more) -> QueryConfig:
    return QueryConfig(
        lookback_ms=arguments.lookback_seconds * 1000,
        stalest=arguments.stalest,
        distinct_times=arguments.distinct_times,
        **more,
    )


def _is_resumable(arguments: argparse.Namespace) -> bool:
    """Return whether the source can resume. Sockets cannot: offsets reset on each connection."""
    return bool(arguments.captures or arguments.feed_table or arguments.kafka)


def _read_feed(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.captures:
        return read_capture_feed(spark, arguments.captures)
    if arguments.feed_table:
        return read_table_feed(spark, arguments.feed_table)
    if arguments.kafka:
        return read_kafka_feed(spark, *arguments.kafka)
    return socket_feed(spark, arguments.host, arguments.port)


def _get_trigger_interval(arguments: argparse.Namespace) -> str | None:
    return None if arguments.once else arguments.interval


def _run_batch_query(arguments: argparse.Namespace) -> None:
    """Run a batch query over a folder of capture files or a typed table."""
    mode, config = arguments.mode, _rules(arguments)
    spark = build_session(f"tardigrid answer {mode}")
    if arguments.table:
        result_df = query_reports(
            read_typed_reports(spark, arguments.table), [mode], config
        )[mode]
    else:
        result_df = query_captures(spark, arguments.input, [mode], config)[mode]
    if arguments.output:
        result_df = MODES[mode].present(write_table(result_df, arguments.output))
    print_rows(mode, result_df)


def _run_streaming_query(arguments: argparse.Namespace) -> None:
    """Run a streaming query over a live feed and print the result at every trigger."""
    spark = build_session(f"tardigrid follow {arguments.mode}")
    lines_df = _read_feed(spark, arguments)
    output_dir = arguments.output
    if output_dir and not _is_resumable(arguments):
        output_dir = f"{output_dir}/connection-{uuid.uuid4().hex}"
    state_ttl_ms = arguments.remember_seconds and arguments.remember_seconds * 1000
    config = _rules(arguments, clock=arguments.clock, remember_ms=state_ttl_ms)
    runner = LiveQueryRunner(spark, [arguments.mode], output_dir, config, print_rows)
    if arguments.once:
        runner.drain(lines_df)
    else:
        await_all(runner.start(lines_df, arguments.interval))


def _record_feed(arguments: argparse.Namespace) -> None:
    """Record a live feed into capture files."""
    spark = build_session("tardigrid record")
    recorder = FeedRecorder(spark, arguments.output, _is_resumable(arguments))
    await_all(
        [recorder.start(_read_feed(spark, arguments), _get_trigger_interval(arguments))]
    )


def _ingest_captures(arguments: argparse.Namespace) -> None:
    """Load capture files into a typed table as they land."""
    spark = build_session("tardigrid ingest")
    lines_df = stream_capture_folder(spark, arguments.input)
    await_all(
        [
            CaptureIngest(spark, arguments.output).start(
                lines_df, _get_trigger_interval(arguments)
            )
        ]
    )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a named job over the raw tables of a data folder."""
    spark = build_session(f"tardigrid {arguments.job}")
    job = catalog.jobs()[arguments.job]
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, arguments.data, arguments.output)
    elif arguments.output:
        result_df = write_table(job(spark, arguments.data), arguments.output)
    else:
        result_df = job(spark, arguments.data)
    result_df.show(truncate=80)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.action(arguments)
