"""Command-line interface: one subcommand per job, plus ``query`` for reports."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.catalog import QUERIES
from meterline.errors import JobError
from meterline.plans.analytics import mart
from meterline.plans.cleaning import inspection
from meterline.plans.cleaning.incremental import IncrementalCleanedTable
from meterline.plans.cleaning.job import run_cleaning, write_rejects
from meterline.plans.maintenance.backfill import run_backfill, run_salvage
from meterline.plans.maintenance.compaction import compact_daily_loads, run_compaction
from meterline.plans.maintenance.corrections import upsert_latest
from meterline.plans.replay.job import BATCH_SIZE, run_replay
from meterline.plans.replay.resend import resend_lost_trips
from meterline.schemas import (
    CLEANED_SCHEMA,
    DELIVERY_REPORT_SCHEMA,
    HISTORY_SCHEMA,
    RAW_SCHEMA,
    ZONE_SCHEMA,
)
from meterline.session import create_spark_session
from meterline.sources import files
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.tables import read_parquet, read_trip_files
from meterline.sources.topics import Topic, open_topic
from meterline.sources.trip_store import TripStore, open_store
from meterline.streaming.delivery_match import DeliveryMatch
from meterline.streaming.district_totals import DistrictTotals
from meterline.streaming.end_to_end import run_all_stages
from meterline.streaming.ingest import run_ingest, run_store_load
from meterline.streaming.offset_gaps import OffsetGaps
from meterline.streaming.refine import run_dedup, run_stream_cleaning
from meterline.streaming.runner import TRIGGER_INTERVAL, LiveTable
from meterline.streaming.versions import TripVersions
from meterline.streaming.windows import RejectAlerts, SendSessions, ZoneWindows

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


_FLAG_KWARGS = {"action": "store_true"}
_KEY_VALUE_KWARGS = {
    "action": "append",
    "default": [],
    "type": _key_value,
    "metavar": "KEY=VALUE",
}

# Shared definitions, so an option has the same meaning in every command that accepts it.
OPTIONS = {
    "history": {"nargs": "+", "help": "Parquet files or folders of past trips"},
    "plain-files": {
        **_FLAG_KWARGS,
        "help": "the history has no source_file and source_row columns",
    },
    "topic": {"help": "kafka://host:port/name, or a folder of messages"},
    "topic-option": {**_KEY_VALUE_KWARGS, "help": "passed to Spark's Kafka connector"},
    "progress": {"help": "the replay's progress file"},
    "start-over": {
        **_FLAG_KWARGS,
        "help": "discard the progress and send every trip again",
    },
    "max-message-bytes": {
        "type": int,
        "help": "the topic's limit; a larger message fails alone",
    },
    "batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "trips per batch (%(default)s)",
    },
    "batches-per-commit": {
        "type": int,
        "help": "batches published by one parallel write",
    },
    "stop-after": {"type": int, "metavar": "BATCHES", "help": "end the run early"},
    "pause": {
        "type": float,
        "default": 0,
        "metavar": "SECONDS",
        "help": "wait between writes",
    },
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "intake-limit": {
        "type": int,
        "help": "messages (Kafka, 1000) or files (folder) per batch",
    },
    "interval": {
        "default": TRIGGER_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "once": {**_FLAG_KWARGS, "help": "work through what has arrived, then stop"},
    "preview": {**_FLAG_KWARGS, "help": "log three parsed messages of each batch"},
    "set-aside": {"help": "folder for the rows or messages that are turned away"},
    "batch-log": {"help": "folder for one record of counts per batch"},
    "store": {"help": "jdbc: URL or folder of the keyed trip table"},
    "table": {
        "default": "trips",
        "help": "name of the table in a database (%(default)s)",
    },
    "store-option": {**_KEY_VALUE_KWARGS, "help": "passed to Spark's JDBC connector"},
    "insert-size": {"type": int, "help": "rows per insert, or per file"},
    "raw": {"nargs": "+", "help": "raw folders, read as one table"},
    "cleaned": {"help": "folder of the cleaned table"},
    "consistent-totals": {
        **_FLAG_KWARGS,
        "help": "repair all eight fees before adding up the total",
    },
    "trip-id": {"type": int, "help": "also show this cleaned trip"},
    "legacy": {"help": "raw files of the older loader"},
    "dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "rewrite only these days",
    },
    "reports": {"help": "folder of the replay's delivery reports"},
    "zones": {"help": "the zone lookup"},
    "work": {"help": "folder for the topic, the raw table and their progress"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "data": {"help": "folder that holds each table as <table>.parquet"},
    "output": {"help": "folder to write to"},
    "rows": {"type": int, "default": 20, "help": "rows to show (%(default)s)"},
}
_STREAM_OPTIONS = "topic-option intake-limit interval once"
_WATCH_OPTIONS = f"{_STREAM_OPTIONS} rows"
_STORE_OPTIONS = "table store-option insert-size"

_COMMANDS: dict[Command, tuple[list[str], list[str]]] = {}


def command(needs: str, takes: str = "") -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name.

    ``needs`` and ``takes`` list its required and optional ``OPTIONS``, separated by spaces.
    """

    def register(func: Command) -> Command:
        _COMMANDS[func] = (needs.split(), takes.split())
        return func

    return register


@command(
    needs="history topic progress",
    takes="plain-files topic-option batch-size batches-per-commit stop-after pause reports"
    " start-over max-message-bytes",
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the history as keyed JSON messages, resuming from the saved progress."""
    run_replay(
        _history(spark, args),
        _topic_from_args(args),
        args.progress,
        batch_size=args.batch_size,
        batches_per_commit=args.batches_per_commit,
        stop_after_batches=args.stop_after,
        pause_seconds=args.pause,
        deliveries=DeliveryLog(spark, args.reports) if args.reports else None,
        start_over=args.start_over,
    )


@command(
    needs="topic output checkpoint",
    takes=f"{_STREAM_OPTIONS} set-aside batch-log preview store {_STORE_OPTIONS}",
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the messages that pass the quality gate to a raw directory."""
    run_ingest(
        spark,
        _topic_from_args(args),
        args.output,
        args.checkpoint,
        _get_trigger_interval(args),
        quarantine_path=args.set_aside,
        progress_path=args.batch_log,
        store=_store_from_args(spark, args) if args.store else None,
        preview=args.preview,
    )


@command(
    needs="topic store set-aside checkpoint",
    takes=f"{_STREAM_OPTIONS} {_STORE_OPTIONS}",
)
def load_store(spark: SparkSession, args: Namespace) -> None:
    """Insert new trips from the topic into the keyed table."""
    store = _store_from_args(spark, args)
    run_store_load(
        spark,
        _topic_from_args(args),
        store,
        args.set_aside,
        args.checkpoint,
        _get_trigger_interval(args),
    )


@command(needs="raw cleaned", takes="set-aside consistent-totals")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw data, report on each rule and overwrite the cleaned table."""
    if args.set_aside:
        write_rejects(spark, args.raw, args.set_aside)
    run_cleaning(spark, args.raw, args.cleaned, args.consistent_totals)


@command(needs="raw cleaned", takes="rows trip-id")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Compare the cleaned table with the raw table; fail if the cleaned ids are not unique."""
    raw_df = read_parquet(spark, RAW_SCHEMA, *args.raw)
    cleaned_df = read_parquet(spark, CLEANED_SCHEMA, args.cleaned)
    inspection.compare_non_null_counts(raw_df, cleaned_df).show(
        len(CLEANED_SCHEMA), truncate=False
    )
    for name, trips_df in (("raw", raw_df), ("cleaned", cleaned_df)):
        trips_df.printSchema()
        inspection.preview_trips(trips_df, name, args.rows).show(
            args.rows, truncate=False
        )
    if args.trip_id is not None:
        cleaned_df.filter(cleaned_df.trip_id == args.trip_id).show(
            truncate=False, vertical=True
        )
    inspection.audit_ids(raw_df, cleaned_df).show()


@command(needs="history work cleaned", takes="plain-files start-over")
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run replay, ingest and cleaning end to end on the history."""
    run_all_stages(_history(spark, args), args.work, args.cleaned, args.start_over)


@command(
    needs="history reports topic", takes="plain-files topic-option max-message-bytes"
)
def resend(spark: SparkSession, args: Namespace) -> None:
    """Retry failed sends that the replay has already moved past, and write delivery reports."""
    reports_df = read_parquet(spark, DELIVERY_REPORT_SCHEMA, args.reports)
    resend_lost_trips(
        reports_df,
        _history(spark, args),
        _topic_from_args(args),
        DeliveryLog(spark, args.reports),
    )


@command(needs="topic store", takes=f"topic-option {_STORE_OPTIONS}")
def correct_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest message for each trip into the keyed table."""
    upsert_latest(_store_from_args(spark, args), _topic_from_args(args).read(spark))


@command(needs="raw topic output", takes="topic-option")
def update_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw files and messages not yet ingested into a cleaned table."""
    table = IncrementalCleanedTable(spark, args.raw, args.output)
    table.create_if_missing()
    table.merge(_topic_from_args(args).read(spark))


@command(needs="legacy raw output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append the legacy loader's messages that are missing from the raw table."""
    run_backfill(spark, args.legacy, args.raw, args.output)


@command(needs="topic raw output", takes="topic-option")
def salvage(spark: SparkSession, args: Namespace) -> None:
    """Append the rejected messages that lenient parsing can recover."""
    run_salvage(_topic_from_args(args).read(spark), args.raw, args.output)


@command(needs="raw output", takes="dates")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw directories as one table partitioned by pickup date."""
    run_compaction(spark, args.raw, args.output, args.dates)


@command(needs="raw")
def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Compact each past day's ingest loads into one, within the same raw directory."""
    for raw_dir in args.raw:
        log.info(
            "Merged %d days in %s", len(compact_daily_loads(spark, raw_dir)), raw_dir
        )


@command(needs="cleaned zones output")
def publish_mart(spark: SparkSession, args: Namespace) -> None:
    """Publish a cleaned table as a fact table with zone, date and payment dimensions."""
    cleaned_df = read_parquet(spark, CLEANED_SCHEMA, args.cleaned)
    mart.publish_mart(
        cleaned_df, read_parquet(spark, ZONE_SCHEMA, args.zones), args.output
    )


@command(needs="topic output checkpoint", takes=_STREAM_OPTIONS)
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Validate, repair and enrich trips as they arrive."""
    run_stream_cleaning(
        spark,
        _topic_from_args(args),
        args.output,
        args.checkpoint,
        _get_trigger_interval(args),
    )


@command(needs="topic output checkpoint", takes=_STREAM_OPTIONS)
def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the trips streamed from the topic."""
    run_dedup(
        spark,
        _topic_from_args(args),
        args.output,
        args.checkpoint,
        _get_trigger_interval(args),
    )


@command(needs="topic output checkpoint", takes=_WATCH_OPTIONS)
def watch_zones(spark: SparkSession, args: Namespace) -> None:
    """Aggregate demand and fares per pickup zone over sliding one-hour windows."""
    _watch(ZoneWindows(spark, args.output), args)


@command(needs="topic zones output checkpoint", takes=_WATCH_OPTIONS)
def watch_districts(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily totals per district, applying corrections from resent trips."""
    _watch(
        DistrictTotals(read_parquet(spark, ZONE_SCHEMA, args.zones), args.output), args
    )


@command(needs="topic output checkpoint", takes=_WATCH_OPTIONS)
def watch_rejects(spark: SparkSession, args: Namespace) -> None:
    """Alert when the ingest reject rate exceeds 10 percent."""
    _watch(RejectAlerts(spark, args.output), args)


@command(needs="topic output checkpoint", takes=_WATCH_OPTIONS)
def watch_bursts(spark: SparkSession, args: Namespace) -> None:
    """Track bursts of messages per partition as session windows."""
    _watch(SendSessions(spark, args.output), args)


@command(needs="topic output checkpoint", takes=_WATCH_OPTIONS)
def watch_gaps(spark: SparkSession, args: Namespace) -> None:
    """Track the offset ranges missing from the topic."""
    _watch(OffsetGaps(spark, args.output), args)


@command(needs="topic reports output checkpoint", takes=_WATCH_OPTIONS)
def watch_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the replay's delivery reports with the messages in the topic."""
    _watch(DeliveryMatch(spark, args.reports, args.output), args)


@command(needs="topic output checkpoint", takes=_WATCH_OPTIONS)
def watch_versions(spark: SparkSession, args: Namespace) -> None:
    """Track every version of each trip with its validity interval."""
    _watch(TripVersions(spark, args.output), args)


@command(needs="name data", takes="output rows")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and show the first rows or write the full result."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        files.publish_parquet(result_df, args.output)
    else:
        result_df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "meterline", description="Spark jobs for taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for func, (required, optional) in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=func, intake_limit=None, max_message_bytes=None)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on ``JobError``, 130 on interrupt."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, func in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(func)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    try:
        args.run(create_spark_session(f"meterline {args.command}"), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info("Interrupted; the same command goes on from the last finished step")
        return 130
    return 0


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.plain_files:
        return read_trip_files(spark, *args.history)
    return read_parquet(spark, HISTORY_SCHEMA, *args.history)


def _topic_from_args(args: Namespace) -> Topic:
    options = dict(args.topic_option)
    return open_topic(args.topic, args.intake_limit, options, args.max_message_bytes)


def _store_from_args(spark: SparkSession, args: Namespace) -> TripStore:
    return open_store(
        spark, args.store, args.table, args.insert_size, dict(args.store_option)
    )


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.interval


def _watch(table: LiveTable, args: Namespace) -> None:
    """Stream the topic into the table, then show the table if the query terminates normally."""
    table.follow(_topic_from_args(args), args.checkpoint, _get_trigger_interval(args))
    table.read().show(args.rows, truncate=False)
