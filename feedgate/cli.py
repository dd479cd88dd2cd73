"""CLI for the end-to-end jobs. Commands take paths, and batch jobs print a result preview."""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgate.plans.cdc.replica import Replica, load_replica
from feedgate.plans.inbox.file_schema import CUSTOMER_FILES, FileSchema
from feedgate.plans.inbox.ingestion import ingest
from feedgate.plans.inbox.ledger import Ledger
from feedgate.plans.lake.orders import load_orders, load_orders_strictly
from feedgate.plans.partner.evaluation import evaluate_deliveries
from feedgate.plans.partner.quality_checks import run_quality_checks
from feedgate.plans.partner.release import DeliveryReleases
from feedgate.plans.warehouse.loading import load_exports
from feedgate.plans.warehouse.models import build_revenue_model
from feedgate.queries import QUERIES
from feedgate.runs import Run
from feedgate.session import build_session
from feedgate.sources.csv_files import load_csv_folder
from feedgate.sources.feeds import read_partner_customers, read_partner_events
from feedgate.sources.landed import read_landed
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import save
from feedgate.streaming import routing
from feedgate.streaming.intake import InboxIntake
from feedgate.streaming.outputs import Receipts, RetryList
from feedgate.streaming.realtime import CONSOLE, start_normaliser
from feedgate.streaming.replication import TopicReplica, start_cdc_file_stream
from feedgate.streaming.runner import Stream, stop_gracefully


def evaluate(
    spark: SparkSession, customers: str, events: str, output: str
) -> DataFrame:
    """Evaluate partner deliveries and produce an onboarding recommendation."""
    return evaluate_deliveries(spark, customers, events, output)


def quality_checks(
    spark: SparkSession, customers: str, events: str, output: str
) -> DataFrame:
    """Evaluate partner deliveries and export the five data quality reports."""
    return run_quality_checks(spark, customers, events, output)


def release(
    spark: SparkSession,
    deliveries: str,
    customers: str,
    events: str,
    rules: str,
    output: str,
) -> DataFrame:
    """Validate scheduled deliveries, hold those that fail and publish the rest."""
    feed = read_partner_customers(spark, customers)
    releases = DeliveryReleases(spark, output)
    run = Run()
    feed.write_faults(join_path(output, "inputs", run.id))
    releases.release(
        read_landed(spark, deliveries, "partner_deliveries"),
        feed.records,
        read_partner_events(spark, events),
        read_landed(spark, rules, "field_rules"),
        run,
    )
    return releases.report()


def ingest_files(
    spark: SparkSession, inbox: str, stage_root: str, schema: str = ""
) -> DataFrame:
    """Validate uploaded files and copy them to their stage directories."""
    file_schema = FileSchema.load(spark, schema) if schema else CUSTOMER_FILES
    return ingest(spark, inbox, file_schema, stage_root)


def failure_evidence(spark: SparkSession, stage_root: str, output: str) -> DataFrame:
    """Export each rejected file's failure reasons from the ingestion ledger."""
    return save(Ledger(spark, stage_root).evidence(), output)


def load_csv(spark: SparkSession, folder: str, columns: str, output: str) -> DataFrame:
    """Load CSV files using each file's header, selecting the comma-separated `columns`."""
    return load_csv_folder(spark, folder, columns.split(","), output)


def lake(
    spark: SparkSession, orders: str, output: str, table: str = "orders"
) -> DataFrame:
    """Publish order files as a table partitioned by order date."""
    return load_orders(spark, orders, output, table)


def lake_strict(spark: SparkSession, orders: str, output: str) -> DataFrame:
    """Load order files independently, rejecting any file with an unparseable value."""
    return load_orders_strictly(spark, orders, output)


def warehouse(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Append order exports to raw.orders and rebuild analytics.customer_revenue."""
    load_exports(spark, exports, output)
    return build_revenue_model(spark, output)


def replica(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Build the customers replica from full-load and CDC files."""
    return load_replica(spark, feed, output)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on landed tables, optionally writing it to `output` as Parquet."""
    if name not in QUERIES:
        raise SystemExit(f"unknown query {name}; see list-queries")
    result_df = QUERIES[name](spark, data_dir)
    return save(result_df, output) if output else result_df


def event_handler(stream: Stream, output: str) -> StreamingQuery:
    """Store valid events; quarantine and alert on invalid ones."""
    destinations = routing.Destinations.below(stream.spark, output)
    retries = RetryList(stream.spark, join_path(output, "retries"))
    return routing.start_event_handler(stream, destinations, retries)


def worker(
    stream: Stream,
    output: str,
    input_mode: str = "queue",
    max_records: int = routing.WORKER_MAX_RECORDS,
) -> StreamingQuery:
    """Consume the queue or stream, acknowledging each record after its output is written."""
    destinations = routing.Destinations.below(stream.spark, output)
    receipts = Receipts(stream.spark, join_path(output, "receipts"))
    return routing.start_worker(stream, destinations, receipts, input_mode, max_records)


def shard_processor(stream: Stream, output: str) -> StreamingQuery:
    """Store valid events from all shards exactly as received."""
    destinations = routing.Destinations.below(stream.spark, output)
    receipts = Receipts(stream.spark, join_path(output, "receipts"))
    return routing.start_shard_processor(stream, destinations, receipts)


def normalise(stream: Stream, sink: str = CONSOLE) -> StreamingQuery:
    """Trim each line of the analytics stream and write it to the sink."""
    return start_normaliser(stream, sink)


def apply_changes(stream: Stream, output: str) -> StreamingQuery:
    """Apply CDC files to the customers replica as they arrive."""
    return start_cdc_file_stream(stream, Replica(stream.spark, output))


def follow_topic(stream: Stream, output: str) -> StreamingQuery:
    """Apply changes from the CDC topic to the customers replica."""
    return TopicReplica(stream.spark, output).follow(stream)


def watch_inbox(stream: Stream, output: str) -> StreamingQuery:
    """Validate each uploaded file as soon as its checksum and marker files arrive."""
    return InboxIntake(stream.spark, output).follow(stream)


BATCH_JOBS = (
    evaluate,
    quality_checks,
    release,
    ingest_files,
    failure_evidence,
    load_csv,
    lake,
    lake_strict,
    warehouse,
    replica,
    query,
)
STREAM_JOBS = (
    event_handler,
    worker,
    shard_processor,
    normalise,
    apply_changes,
    follow_topic,
    watch_inbox,
)
STREAM_OPTIONS = {
    "source": {"required": True, "help": "a folder, or kafka://SERVERS/TOPIC"},
    "checkpoint": {
        "required": True,
        "help": "the folder that keeps this job's progress",
    },
    "batch_limit": {"type": int, "help": "most files, or topic records, per batch"},
    "interval": {
        "help": "keep running with a batch every so often, as in '10 seconds'"
    },
    "file_format": {"default": "parquet", "choices": ["parquet", "json"]},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        print(
            *(f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()),
            sep="\n",
        )
        return
    spark = build_session(f"feedgate {job.__name__}")
    if job in STREAM_JOBS:
        stream = Stream(spark, **{name: options.pop(name) for name in STREAM_OPTIONS})
        _await_termination(job(stream, **options))
    else:
        job(spark, **options).show(truncate=False)


def _await_termination(streaming_query: StreamingQuery) -> None:
    """Wait for the query to terminate. On SIGTERM, stop it after the current micro-batch."""
    shutdown = Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: shutdown.set())
    try:
        while not streaming_query.awaitTermination(1):
            if shutdown.is_set():
                stop_gracefully(streaming_query)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS + STREAM_JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, settings in _get_job_options(job).items():
            subparser.add_argument("--" + name.replace("_", "-"), **settings)
    subparsers.add_parser("list-queries", help="Describe the queries.").set_defaults(
        job=None
    )
    return parser


def _get_job_options(job: Callable) -> dict[str, dict]:
    _, *parameters = inspect.signature(job).parameters.values()
    job_options = {
        param.name: {
            "required": param.default is param.empty,
            "default": param.default,
            "type": param.annotation,
        }
        for param in parameters
    }
    return STREAM_OPTIONS | job_options if job in STREAM_JOBS else job_options
