"""The command line: each job of the order pipeline as a command that a scheduler can call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.catalog import discover_queries
from orderlake.incremental.facts import merge_into_database
from orderlake.ingest.loader import load_prefix
from orderlake.ingest.recovery import resend_lost_rows
from orderlake.ingest.repairs import reprocess_quarantine
from orderlake.plans.column_catalog import describe_tables
from orderlake.plans.daily_run import DailyRun, RunResult
from orderlake.plans.lakehouse import LAYERS, Lakehouse
from orderlake.quality.gate import CHECKS, QualityGateFailed, enforce_gate, gate_report
from orderlake.reports.dashboard import build_visual_metrics
from orderlake.reports.published import REPORTS, build_published_report
from orderlake.sources.commits import ConcurrentWrite, TableNotFound
from orderlake.sources.csv_files import read_source_files
from orderlake.sources.dataset import TABLE_SCHEMAS
from orderlake.sources.sql_database import MergeRefused, SqlDatabase
from orderlake.sources.tables import Table
from orderlake.sources.topic import (
    MAX_BATCH_BYTES,
    MAX_BATCH_MESSAGES,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from orderlake.streaming.consumer import Consumer, ConsumerPolicy
from orderlake.workspace import temporary_steps

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new source rows through topic, landing, raw table, silver, gold and the gate."""
    pipeline = DailyRun(
        spark, args.root, _create_topic(spark, args), _build_consumer_policy(args)
    )
    source = pipeline.unsent_files(args.source, not args.single_line)
    result = pipeline.run(source, args.rows_per_run, args.as_of, dict(args.tolerate))
    _write_or_show(result.sent, args)
    _raise_on_gate_failure(result)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the source rows after each file's cursor as JSON messages."""
    pipeline = DailyRun(spark, args.root, _create_topic(spark, args))
    source = pipeline.unsent_files(args.source, not args.single_line)
    _write_or_show(pipeline.publish(source, args.rows_per_run), args)


def cursor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set one source file's cursor, so that publishing goes on from that row."""
    _write_or_show(
        DailyRun(spark, args.root).run_log.set_cursor(args.file, args.offset), args
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resend the rows that the cursors have passed but that the topic does not hold."""
    pipeline = DailyRun(spark, args.root, _create_topic(spark, args))
    source = read_source_files(spark, args.source, not args.single_line)
    log.info(
        "Resent %d rows",
        resend_lost_rows(source, pipeline.topic, pipeline.run_log).count(),
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topic as dated CSV files until it is idle, parking the batches that keep failing."""
    DailyRun(
        spark, args.root, _create_topic(spark, args), _build_consumer_policy(args)
    ).land()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the parked batches."""
    consumer = Consumer(spark, args.root, ConsumerPolicy(batch_rows=args.batch_rows))
    log.info("Replayed %s", consumer.replay())


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the newly landed batches, or the new files below a prefix, into the raw table."""
    pipeline = DailyRun(spark, args.root)
    if args.prefix:
        load_prefix(args.prefix, pipeline.raw)
    else:
        pipeline.load()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined records that a file of rules repairs; count the reasons that remain."""
    rules = spark.read.json(args.rules, TABLE_SCHEMAS["repair_rules"], mode="FAILFAST")
    outcomes = reprocess_quarantine(DailyRun(spark, args.root).raw, rules)
    _write_or_show(outcomes.groupBy("first_reason", "reject_reason").count(), args)


def transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold, and publish gold if it passes the gate."""
    _raise_on_gate_failure(
        DailyRun(spark, args.root).transform(args.as_of, dict(args.tolerate))
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish chosen layers without the gate."""
    pipeline = DailyRun(spark, args.root)
    pipeline.lakehouse.refresh(pipeline.raw.orders(), args.layers, args.as_of)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the quality checks on the published gold tables, and fail if one does not pass."""
    gold = Lakehouse(spark, args.root).gold()
    tolerances = dict(args.tolerate)
    _write_or_show(gate_report(gold, tolerances), args)
    enforce_gate(gold, tolerances)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dashboard extract with the figures of the published orders."""
    orders = Lakehouse(spark, args.root).silver_behind_gold()
    _get_dashboard_table(spark, args).replace(build_visual_metrics(orders))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard report on the published tables."""
    _write_or_show(build_published_report(Lakehouse(spark, args.root), args.name), args)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the published gold tables to the SQL database that the session names."""
    database = SqlDatabase.from_session(spark)
    for name, rows in Lakehouse(spark, args.root).gold()._asdict().items():
        if args.merge and name == "fct_order":
            log.info("Merged %d facts", merge_into_database(rows, database, name))
        else:
            database.replace_rows(rows, name)


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the catalog of every published column's type, nulls, distinct values and range."""
    pipeline = DailyRun(spark, args.root)
    described = Table(spark, f"{args.root}/catalog")
    pipeline.lakehouse.refresh(pipeline.raw.orders(), ["bronze"])
    described.replace(describe_tables(pipeline.lakehouse.relations()))
    _write_or_show(described.read(), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the pipeline's tables."""
    pipeline = DailyRun(spark, args.root)
    extract = _get_dashboard_table(spark, args)
    views = {
        "landed_batches": pipeline.landing.receipts(),
        "dead_letters": pipeline.landing.dead_letters(),
        "quarantine": pipeline.raw.quarantine(),
        "bronze_orders": pipeline.raw.orders(),
        **pipeline.lakehouse.tables(),
        **({"dashboard": extract.read()} if extract.exists() else {}),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a shop dataset."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each takes its help from its function's docstring."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *option_groups: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        own.set_defaults(command=command)
        for add_options in option_groups:
            add_options(own)
        return own

    sending = (_root_option, _source_options, _topic_options)
    landing = (_batch_rows_option, _consumer_options)
    daily = (
        *sending,
        _limit_option,
        *landing,
        _date_option,
        _gate_options,
        _output_options,
    )
    add(run, *daily).set_defaults(idle_seconds=0)
    add(publish, *sending, _limit_option, _output_options)
    add(cursor, _root_option, _cursor_arguments, _output_options)
    add(backfill, *sending)
    add(land, _root_option, _topic_options, *landing)
    add(replay, _root_option, _batch_rows_option)
    add(load, _root_option).add_argument(
        "--prefix", help="a folder that another system writes"
    )
    add(repair, _root_option, _output_options).add_argument(
        "rules", help="a JSON Lines file"
    )
    add(transform, _root_option, _date_option, _gate_options)
    add(refresh, _root_option, _date_option, _layer_option)
    add(check, _root_option, _gate_options, _output_options)
    add(dashboard, _root_option)
    add(report, _root_option, _output_options).add_argument("name", choices=REPORTS)
    add(export, _root_option).add_argument(
        "--merge",
        action="store_true",
        help="send only new and changed facts to the existing table",
    )
    add(catalog, _root_option, _output_options)
    add(sql, _root_option, _output_options).add_argument("statement")
    add(query, _query_arguments, _output_options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails, or a table is missing or in use."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"orderlake {args.command.__name__}"
    ).getOrCreate()
    try:
        with temporary_steps(spark):
            args.command(spark, args)
    except (QualityGateFailed, MergeRefused, TableNotFound, ConcurrentWrite) as failure:
        log.error("%s", failure)
        return 1
    return 0


def _root_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds the pipeline's state"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="an order CSV file, or a folder of them"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so large files can be split among tasks",
    )


def _limit_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows-per-run", type=int, help="rows per source file; all by default"
    )


def _cursor_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("file", help="the file's path below the source folder")
    parser.add_argument(
        "offset", type=int, help="the first row to send next, counted from 0"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka in place of ROOT/topic"
    )
    parser.add_argument("--topic", default="orders", help="the name of the Kafka topic")
    parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="per batch of ROOT/topic",
    )
    parser.add_argument(
        "--max-batch-messages",
        type=int,
        default=MAX_BATCH_MESSAGES,
        help="per batch of Kafka",
    )


def _batch_rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-rows",
        type=int,
        default=ConsumerPolicy.batch_rows,
        help="the most rows in a landed file; that many waiting rows are flushed at once",
    )


def _consumer_options(parser: argparse.ArgumentParser) -> None:
    for name, kind, purpose in (
        ("flush_seconds", float, "flush waiting rows this long after the last flush"),
        (
            "idle_seconds",
            float,
            "stop after this long without a message; 0 drains the topic",
        ),
        ("attempts", int, "park a batch after this many failed writes"),
    ):
        default = getattr(ConsumerPolicy, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=kind, default=default, help=purpose
        )


def _date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="leave out later orders; today by default",
    )


def _layer_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)


def _gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tolerate",
        type=_tolerance,
        action="append",
        default=[],
        metavar="CHECK=COUNT",
        help=f"let a check pass with up to COUNT findings; one of {', '.join(CHECKS)}",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _query_arguments(parser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.add_argument("data_dir", metavar="DATA_DIR")
    summaries = (
        f"  {name}: {inspect.getdoc(q).splitlines()[0]}" for name, q in queries.items()
    )
    parser.epilog = "\n".join(["queries:", *summaries])


def _tolerance(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    if name not in CHECKS or not count.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected CHECK=COUNT with one of {', '.join(CHECKS)}"
        )
    return name, int(count)


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if not args.kafka:
        return FolderTopic(spark, f"{args.root}/topic", args.max_batch_bytes)
    servers = {"kafka.bootstrap.servers": args.kafka}
    return KafkaTopic(spark, args.topic, servers, args.max_batch_messages)


def _build_consumer_policy(args: argparse.Namespace) -> ConsumerPolicy:
    names = ("batch_rows", "flush_seconds", "idle_seconds", "attempts")
    return ConsumerPolicy(**{name: getattr(args, name) for name in names})


def _get_dashboard_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return Table(spark, f"{args.root}/dashboard")


def _raise_on_gate_failure(result: RunResult) -> None:
    if result.gate_failure:
        raise result.gate_failure


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)
