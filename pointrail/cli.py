"""Run pointrail's queries and streaming jobs.

A topic is a folder of Parquet files or kafka://host:port[/name][?option=value].
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointrail.defaults import GESTURE_TOPIC, LATENESS_MS, POSITION_TOPIC, REFRESH_MS
from pointrail.functions.times import format_duration
from pointrail.operators.points import filter_complete_points
from pointrail.operators.templates import (
    BUILT_IN_SETS,
    TEMPLATES_SCHEMA,
    Template,
    load_templates,
)
from pointrail.queries.catalog import QUERIES
from pointrail.session import build_session
from pointrail.sources.archive import Archive
from pointrail.sources.inputs import SAMPLES_SCHEMA, SCHEMAS, stream_files
from pointrail.sources.tables import Table
from pointrail.sources.topics import EARLIEST, LATEST, Topic, open_topic, subscribe
from pointrail.streaming import (
    archiving,
    dashboard,
    gestures,
    readers,
    statistics,
    tracking,
)
from pointrail.streaming.application import Application
from pointrail.streaming.job import StreamJob
from pointrail.streaming.publishing import PositionPublisher

# Maps each streaming job name to its class and the options it takes besides the location arguments.
JOBS: dict[str, tuple[type[StreamJob], tuple[str, ...]]] = {
    "publish": (PositionPublisher, ("topic",)),
    "statistics": (statistics.WindowStatistics, ("lateness_ms", "preview")),
    "lateness": (statistics.PerSourceLateness, ("lateness_ms",)),
    "changelog": (statistics.StatisticsChangelog, ()),
    "delivery-lag": (statistics.DeliveryLag, ("lateness_ms",)),
    "gestures": (gestures.GestureDetector, ("topic", "templates")),
    "gestures-once": (gestures.SingleShotDetector, ("topic", "templates")),
    "gesture-areas": (gestures.GestureAreas, ("gesture_topic",)),
    "dashboard": (dashboard.DashboardFeed, ()),
    "heatmap": (dashboard.LiveHeatmap, ("archive",)),
    "hot-zones": (dashboard.HotZones, ()),
    "deduplicate": (tracking.Deduplicator, ()),
    "distance": (tracking.Odometer, ()),
    "sessions": (tracking.SessionTracker, ()),
    "zone-events": (tracking.ZoneWatcher, ("zones",)),
    "archive-positions": (archiving.PositionArchiver, ("archive",)),
    "archive-gestures": (archiving.GestureArchiver, ("archive", "templates")),
    "ingest-gestures": (archiving.GestureIngest, ("archive",)),
    "copy": (readers.TopicCopy, ()),
}

_JOB_OPTIONS = {
    "topic": {"help": "topic to publish to (default: a folder under --output)"},
    "gesture_topic": {"required": True, "help": "topic of gesture messages to read"},
    "templates": {
        "help": f"{', '.join(BUILT_IN_SETS)}, or the folder of a stored template table"
    },
    "archive": {"required": True, "help": "folder of the archive; created if absent"},
    "zones": {"required": True, "help": "Parquet table of screen zones"},
    "lateness_ms": {
        "type": int,
        "default": LATENESS_MS,
        "help": "how late a point may come",
    },
    "preview": {
        "action": "store_true",
        "help": "print a few changed rows of every batch",
    },
}
_BATCH_FILES_OPTION = {
    "type": int,
    "help": "most files of a folder that one micro-batch takes",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pointrail").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pointrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the tables or model that the query writes"
    )
    query_parser.add_argument(
        "--checkpoint", help="folder for the progress (default: under --output)"
    )
    query_parser.add_argument("--batch-files", **_BATCH_FILES_OPTION)
    query_parser.add_argument(
        "--save", help="new Parquet folder for the result (default: print a sample)"
    )
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser("stream", help="run one streaming job")
    job_subparsers = stream_parser.add_subparsers(
        required=True, metavar="job", dest="job"
    )
    for name, (job_type, options) in JOBS.items():
        job_parser = _add_location_arguments(
            job_subparsers.add_parser(name, help=_summary(job_type))
        )
        for option in options:
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", **_JOB_OPTIONS[option]
            )
    stream_parser.set_defaults(run=_run_stream)

    app_parser = _add_location_arguments(
        subparsers.add_parser("app", help="run the publisher and the four readers")
    )
    app_parser.add_argument("--position-topic", help="default: a folder under --output")
    app_parser.add_argument("--gesture-topic", help="default: a folder under --output")
    app_parser.add_argument("--lateness-ms", **_JOB_OPTIONS["lateness_ms"])
    app_parser.set_defaults(run=_run_app)
    return parser


def _add_location_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--source", required=True, help="topic to read, or samples to publish"
    )
    parser.add_argument("--output", required=True, help="folder for the result tables")
    parser.add_argument(
        "--checkpoint", help="folder for the progress (default: under --output)"
    )
    parser.add_argument(
        "--every",
        nargs="?",
        const=format_duration(REFRESH_MS),
        help="keep running at this interval, such as '5 seconds' (if none is named: %(const)s)",
    )
    parser.add_argument("--batch-files", **_BATCH_FILES_OPTION)
    parser.add_argument(
        "--start", choices=(EARLIEST, LATEST), help="where a new reader begins"
    )
    return parser


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _list_queries(args: argparse.Namespace) -> None:
    print("\n".join(f"{name:30}{_summary(query)}" for name, query in QUERIES.items()))


def _run_query(args: argparse.Namespace) -> None:
    query, arg_values = QUERIES[args.name], vars(args)
    options = {
        name: arg_values[name]
        for name in ("output", "checkpoint", "batch_files")
        if arg_values[name]
    }
    if unsupported := sorted(set(options) - set(inspect.signature(query).parameters)):
        flag = unsupported[0].replace("_", "-")
        raise SystemExit(f"{args.name} takes no --{flag}; use --save for its result")
    result = query(_get_or_create_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    job, stream = _build_job(_get_or_create_session(), args)
    job.start(stream, args.checkpoint, args.every).awaitTermination()


def _build_job(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    job_type, option_names = JOBS[args.job]
    output_topic = POSITION_TOPIC if job_type is PositionPublisher else GESTURE_TOPIC
    resolvers = {
        "topic": lambda location: open_topic(
            spark, location or f"{args.output}/{output_topic}", output_topic
        ),
        "gesture_topic": lambda location: _read_message_stream(
            spark, args, location, GESTURE_TOPIC
        ),
        "templates": lambda name: name and _read_templates(spark, name),
        "archive": lambda path: Archive(spark, path),
        "zones": lambda path: spark.read.schema(SCHEMAS["screen_zones"]).parquet(path),
    }
    options = {
        name: resolvers.get(name, lambda value: value)(getattr(args, name))
        for name in option_names
    }

    if job_type is PositionPublisher:
        samples = stream_files(spark, args.source, SAMPLES_SCHEMA, args.batch_files)
        return job_type(spark, args.output, **options), samples
    input_topic = (
        GESTURE_TOPIC if job_type is archiving.GestureIngest else POSITION_TOPIC
    )
    stream = _read_message_stream(spark, args, args.source, input_topic)
    if job_type is gestures.GestureAreas:
        stream = job_type.both_topics(options.pop("gesture_topic"), stream)
    if job_type is dashboard.LiveHeatmap:
        archived_points = filter_complete_points(options["archive"].positions.rows())
        return job_type(spark, args.output).load_archive(archived_points), stream
    return job_type(spark, args.output, **options), stream


def _read_message_stream(
    spark: SparkSession, args: argparse.Namespace, location: str, name: str
) -> DataFrame:
    topic = open_topic(spark, location, name, args.batch_files)
    checkpoint = args.checkpoint or f"{args.output}/_checkpoint"
    return subscribe(topic, f"{checkpoint}/{name}", args.start)


def _run_app(args: argparse.Namespace) -> None:
    spark = _get_or_create_session()

    def resolve_topic(location: str | None, name: str) -> Topic | None:
        return open_topic(spark, location, name, args.batch_files) if location else None

    topics = resolve_topic(args.position_topic, POSITION_TOPIC), resolve_topic(
        args.gesture_topic, GESTURE_TOPIC
    )
    settings = args.lateness_ms, args.start or EARLIEST, args.batch_files
    application = Application(spark, args.output, args.checkpoint, *topics, *settings)
    samples = stream_files(spark, args.source, SAMPLES_SCHEMA, args.batch_files)
    if args.every:
        _await_any_termination(spark, application.start(samples, args.every).values())
    else:
        application.drain(samples).result().show(truncate=False)


def _await_any_termination(
    spark: SparkSession, queries: Iterable[StreamingQuery]
) -> None:
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def _read_templates(spark: SparkSession, name: str) -> list[Template]:
    if name in BUILT_IN_SETS:
        return BUILT_IN_SETS[name]()
    table = Table(spark, name, TEMPLATES_SCHEMA)
    if not table.has_commits():
        raise SystemExit(
            f"{name} is neither a built-in template set nor a stored template table"
        )
    return load_templates(table.read())


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
