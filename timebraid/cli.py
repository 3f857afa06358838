"""Temporal joins of orders with customer tiers: publish logs, run streaming jobs, backfill and report."""

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime, timedelta, timezone
from functools import partial
from inspect import signature

from pyspark.sql import SparkSession

from timebraid import catalog
from timebraid.joins import DEFAULT_JOIN, JOINS
from timebraid.model import CUSTOMERS_TOPIC, INPUT_FORMATS, JOIN_WINDOW, NO_GRACE
from timebraid.plans import (
    backfill,
    customers,
    daily,
    ingest,
    lateness,
    offsets,
    publishing,
)
from timebraid.session import build_session
from timebraid.sources.broker import BrokerTopics
from timebraid.sources.dataset import COMMIT_SCHEMA, Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.logs import Logs
from timebraid.sources.tables import AppendTable
from timebraid.sources.topics import FolderTopics, Topics
from timebraid.streaming.backlog import STEP_RECORDS
from timebraid.streaming.bursts import BurstsJob
from timebraid.streaming.copies import CleanOrdersJob, MirrorJob
from timebraid.streaming.idle_input import WatermarkJoinJob
from timebraid.streaming.job import Deployment, StreamingJob
from timebraid.streaming.monitors import MatchRateJob, MonitorJob, RevenueJob
from timebraid.streaming.table_joins import TableJoinJob
from timebraid.streaming.tiers import CurrentTiersJob, TierChangesJob
from timebraid.streaming.versioned_join import VersionedJoinJob
from timebraid.streaming.window_joins import WindowJoinJob

log = logging.getLogger(__name__)

STREAMING_JOBS: dict[str, Callable[..., StreamingJob]] = {
    **{
        name: partial(WindowJoinJob if join.windowed else TableJoinJob, join=join)
        for name, join in JOINS.items()
    },
    "versioned-join": VersionedJoinJob,
    "watermarked-join": WatermarkJoinJob,
    "current-tiers": CurrentTiersJob,
    "tier-changes": TierChangesJob,
    "clean-orders": CleanOrdersJob,
    "order-bursts": BurstsJob,
    "revenue": RevenueJob,
    "match-rate": MatchRateJob,
}
# ``stream`` options that are forwarded to the job constructor as keyword arguments.
JOB_OPTIONS = ("within", "grace", "size", "wait", "salts", "in_time_order")
DAILY_JOBS = {"window-join": daily.DailyWindowJoin, "enrichment": daily.DailyEnrichment}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("timebraid").setLevel(logging.INFO)
    if options.command == "list":
        for name, report in sorted(catalog.discover_reports().items()):
            print(f"{name:30} {catalog.get_summary(report)}")
    else:
        options.run(spark or build_session(f"timebraid {options.command}"), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until interrupted, resuming from its last checkpoint."""
    deployment = Deployment(
        _topics(spark, options),
        Folder(spark, options.state),
        options.interval,
        options.strict,
        options.trace,
        step_records=None if options.no_steps else options.step_records,
        source=Dataset(spark, options.data).log_stream if options.data else None,
    )
    job_factory = STREAMING_JOBS[options.job]
    job_kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    for name in job_kwargs:
        _check_option_applies(options, name, name in signature(job_factory).parameters)
    job = job_factory(deployment, **job_kwargs)
    _check_option_applies(options, "roster_from", isinstance(job, TableJoinJob))
    _check_option_applies(
        options, "compact", isinstance(job, CurrentTiersJob | MonitorJob)
    )

    if options.roster_from:
        job.bootstrap(Dataset(spark, options.roster_from).table("customer_roster"))
    if not (options.finish and job.finished):
        _run_jobs([job], once=options.once or options.finish)
    if options.finish:
        job.finish()
    if options.compact:
        job.table.compact()


def _check_option_applies(options: Namespace, name: str, applies: bool) -> None:
    if getattr(options, name) is not None and not applies:
        raise SystemExit(f"--{name.replace('_', '-')} does not apply to {options.job}")


def _mirror(spark: SparkSession, options: Namespace) -> None:
    """Stream a dataset's retained logs into the input topics."""
    deployment = Deployment(_topics(spark, options), Folder(spark, options.state))
    data = Dataset(spark, options.data)
    _run_jobs(
        [
            MirrorJob(deployment, topic, data.log_stream(topic))
            for topic in INPUT_FORMATS
        ],
        options.once,
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a dataset's order outbox, tier outbox, customer roster or next tier rotation."""
    data = Dataset(spark, options.data)
    publisher = publishing.Publisher(
        _topics(spark, options), Folder(spark, options.quarantine)
    )
    topic_kwargs = {
        name: value
        for name in ("topic", "partitions")
        if (value := getattr(options, name)) is not None
    }
    match options.what:
        case "orders":
            publisher.orders(data.table("order_outbox"), options.part, **topic_kwargs)
        case "customers":
            publisher.tier_changes(
                data.table("tier_outbox"), options.part, **topic_kwargs
            )
        case "roster":
            publisher.roster(
                data.table("customer_roster"), options.part, **topic_kwargs
            )
        case "rotation":
            publisher.rotation(
                data.table("customer_roster"), options.at, options.part, **topic_kwargs
            )


def _decode(spark: SparkSession, options: Namespace) -> None:
    """Decode an input log into a typed table and a table of rejected records."""
    source_df = _read_logs(spark, options).by_topic[options.topic]
    ingest.write_typed_table(
        source_df, options.topic, Folder(spark, options.out), options.strict
    )


def _recode(spark: SparkSession, options: Namespace) -> None:
    """Rewrite an input log in the standard wire format."""
    source_df = _read_logs(spark, options).by_topic[options.topic]
    ingest.write_standard_log(
        source_df, INPUT_FORMATS[options.topic], Folder(spark, options.out)
    )


def _rekey(spark: SparkSession, options: Namespace) -> None:
    """Merge the input logs into a single log partitioned by customer."""
    ingest.write_rekeyed_log(
        _read_logs(spark, options), Folder(spark, options.out), options.partitions
    )


def _split_late(spark: SparkSession, options: Namespace) -> None:
    """Write a window join's late and on-time input records separately."""
    lateness.write_by_lateness(
        _read_logs(spark, options),
        Folder(spark, options.out),
        options.within,
        options.grace,
    )


def _upsert_orders(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest window join result for each order id into a stored table."""
    backfill.upsert_enriched_orders(
        _read_logs(spark, options), Folder(spark, options.out)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild join output logs in batch and print their control totals."""
    out_dir = Folder(spark, options.out)
    job_names = list(JOINS) if options.job == "all" else [options.job]
    backfill.backfill(_read_logs(spark, options), out_dir, job_names)
    backfill.compute_control_totals(out_dir, job_names).orderBy(
        "job_name", "tier"
    ).show(100, truncate=40)


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Bring a daily batch join up to date."""
    DAILY_JOBS[options.job](Folder(spark, options.out)).catch_up(
        _read_logs(spark, options), options.through
    )


def _merge_customers(spark: SparkSession, options: Namespace) -> None:
    """Merge the customer log into a stored customer table."""
    table = customers.CustomerTable(Folder(spark, options.out))
    if options.roster_from:
        table.load(Dataset(spark, options.roster_from).table("customer_roster"))
    table.merge(
        Logs({CUSTOMERS_TOPIC: _read_logs(spark, options).by_topic[CUSTOMERS_TOPIC]}),
        options.part,
    )


def _take_over(spark: SparkSession, options: Namespace) -> None:
    """Emit a stopped table join's pending results, starting from its committed offsets."""
    data = Dataset(spark, options.data)
    commit_table = AppendTable(Folder(spark, options.out), COMMIT_SCHEMA)
    prior_commits_df = data.table("offset_commits")
    offsets.take_over(
        JOINS[options.job],
        data.logs(),
        prior_commits_df,
        _topics(spark, options),
        commit_table,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run any listed job on a dataset, and show or save its result."""
    result_df = catalog.discover_reports()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=40)


def _run_jobs(jobs: Sequence[StreamingJob], once: bool) -> None:
    if once:
        for job in jobs:
            job.catch_up()
        return
    interrupted = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: interrupted.set())
    with ExitStack() as stack:
        queries = [stack.enter_context(job.running()) for job in jobs]
        log.info("Started %s", ", ".join(job.name for job in jobs))
        while not interrupted.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass
    log.info("Stopped")


def _topics(spark: SparkSession, options: Namespace) -> Topics:
    if options.brokers:
        return BrokerTopics(spark, options.brokers, dict(options.broker_option))
    return FolderTopics(Folder(spark, options.topics))


def _read_logs(spark: SparkSession, options: Namespace) -> Logs:
    if options.data:
        return Dataset(spark, options.data).logs()
    topics = FolderTopics(Folder(spark, options.topics))
    return Logs({topic: topics.open(topic).read() for topic in INPUT_FORMATS})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="timebraid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="Name and describe the jobs that 'report' can run."
    )
    now = datetime.now(timezone.utc)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    add = add_command(
        "stream", _stream, _add_topic_options, _add_streaming_options, _add_step_options
    )
    add("job", nargs="?", default=DEFAULT_JOIN.name, choices=list(STREAMING_JOBS))
    add(
        "--finish",
        action="store_true",
        help="as --once, then release held results and end the job for good",
    )
    add(
        "--strict",
        action="store_true",
        help="stop at an invalid record instead of quarantining it",
    )
    add("--trace", action="store_true", help="write a readable line per join result")
    add(
        "--interval",
        type=seconds,
        default=Deployment.interval,
        help="seconds between micro-batches",
    )
    add(
        "--data",
        metavar="DIR",
        help="read a dataset's retained logs instead of the input topics",
    )
    add(
        "--in-time-order",
        action="store_true",
        default=None,
        help="join waiting records by record time, not arrival",
    )
    add("--within", type=seconds, help="a window join's reach, in seconds")
    add(
        "--grace",
        type=seconds,
        help="the grace period of a window join or of order-bursts, in seconds",
    )
    add(
        "--size",
        type=seconds,
        help="the length of the windows of order-bursts, in seconds",
    )
    add(
        "--wait",
        type=seconds,
        help="how long an order of versioned-join waits, in seconds",
    )
    add(
        "--compact",
        action="store_true",
        default=None,
        help="merge the upserts of the job's table after it stops",
    )
    add(
        "--salts",
        type=int,
        help="tasks over which the watermarked join spreads each customer",
    )
    add(
        "--roster-from",
        metavar="DIR",
        help="dataset whose roster a new table join starts from",
    )

    add_command(
        "mirror", _mirror, _add_data_option, _add_topic_options, _add_streaming_options
    )

    add = add_command(
        "publish", _publish, _add_data_option, _add_topic_options, _add_part_option
    )
    add("what", choices=["orders", "customers", "roster", "rotation"])
    add("--quarantine", required=True, metavar="DIR", help="where incomplete rows go")
    add("--topic", help="instead of the standard input topic")
    add("--partitions", type=int, help="number of partitions of a folder topic")
    add(
        "--at",
        type=instant,
        default=now,
        help="when a rotation takes effect (ISO 8601; default: now)",
    )

    add = add_command("decode", _decode, _add_log_options, _add_out_option)
    add("topic", choices=list(INPUT_FORMATS))
    add("--strict", action="store_true", help="fail at an invalid record")

    add = add_command("recode", _recode, _add_log_options, _add_out_option)
    add("topic", choices=list(INPUT_FORMATS))

    add = add_command("rekey", _rekey, _add_log_options, _add_out_option)
    add("--partitions", type=int, default=ingest.REKEYED_PARTITIONS)

    add_command(
        "split-late",
        _split_late,
        _add_log_options,
        _add_out_option,
        _add_window_options,
    )
    add_command("upsert-orders", _upsert_orders, _add_log_options, _add_out_option)

    add = add_command("backfill", _backfill, _add_log_options, _add_out_option)
    add("job", nargs="?", default="all", choices=["all", *JOINS])

    add = add_command("daily", _daily, _add_log_options, _add_out_option)
    add("job", choices=list(DAILY_JOBS))
    add(
        "--through",
        type=date.fromisoformat,
        default=now.date() - timedelta(days=1),
        help="default: yesterday",
    )

    add = add_command(
        "merge-customers",
        _merge_customers,
        _add_log_options,
        _add_out_option,
        _add_part_option,
    )
    add(
        "--roster-from",
        metavar="DIR",
        help="dataset whose roster the table starts over from",
    )

    add = add_command(
        "take-over", _take_over, _add_data_option, _add_topic_options, _add_out_option
    )
    add(
        "job",
        nargs="?",
        default=DEFAULT_JOIN.name,
        choices=[name for name in JOINS if not JOINS[name].windowed],
    )

    add = add_command("report", _report, _add_data_option)
    add("name", choices=sorted(catalog.discover_reports()), metavar="NAME")
    add(
        "--out",
        metavar="DIR",
        help="save the whole result as Parquet instead of showing its first rows",
    )
    return parser


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the dataset's tables"
    )


def _add_out_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="folder of the tables that the job writes",
    )


def _add_part_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--part",
        required=True,
        help="names this load, so that repeating it doubles nothing",
    )


def _add_log_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--data", metavar="DIR", help="read the retained logs of a dataset"
    )
    group.add_argument("--topics", metavar="DIR", help="read folder topics")


def _add_topic_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--topics", metavar="DIR", help="root of folder topics")
    group.add_argument("--brokers", metavar="HOST:PORT", help="Kafka bootstrap servers")
    parser.add_argument(
        "--broker-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    )


def _add_window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--within",
        type=seconds,
        default=JOIN_WINDOW,
        help="a window join's reach, in seconds",
    )
    parser.add_argument(
        "--grace", type=seconds, default=NO_GRACE, help="its grace period, in seconds"
    )


def _add_streaming_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state",
        required=True,
        metavar="DIR",
        help="root of the jobs' progress and state",
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what the inputs hold now, then stop"
    )


def _add_step_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--step-records",
        type=int,
        default=STEP_RECORDS,
        help="work off waiting input in saved steps of at most so many records (default: %(default)s)",
    )
    group.add_argument(
        "--no-steps",
        action="store_true",
        help="take all waiting input as one micro-batch",
    )


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value
