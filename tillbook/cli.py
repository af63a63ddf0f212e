"""Command-line interface. Uses the session configured by `spark-submit` or the Spark defaults."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tillbook.catalog import get_builtin_queries
from tillbook.operators.gate import silver_expectations
from tillbook.operators.summaries import rank_summary
from tillbook.plans import incremental
from tillbook.plans.full_refresh import refresh_from_files
from tillbook.plans.replay import replay_quarantine, standard_repairs
from tillbook.schema import KEY, TableNames
from tillbook.sources.buckets import BucketSize
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.namespace import RETENTION, Namespace
from tillbook.streaming import ingest, layers, monitors
from tillbook.streaming.inbox import landed_stream
from tillbook.streaming.runner import StreamRunner

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "bronze": ingest.start_bronze,
    "gate": ingest.start_gate,
    "first-deliveries": ingest.start_first_deliveries,
    "silver": layers.start_silver,
    "gold": layers.start_gold,
    "daily-traffic": monitors.start_daily_traffic,
    "open-alerts": monitors.start_open_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run(arguments: Arguments) -> None:
    """Run all pipeline stages for one feed, upserting into silver."""
    feed_args = arguments.source, arguments.format, arguments.run_time
    reject_rules = dict(arguments.reject)
    options = dict(arguments.option)
    _print_json(
        **incremental.run_files(
            _setup_namespace(arguments), *feed_args, reject_rules, **options
        )._asdict()
    )


def _refresh(arguments: Arguments) -> None:
    """Run a full refresh of all five tables from the source files."""
    feed_args = arguments.source, arguments.format, arguments.run_time
    rules = {**silver_expectations(), **dict(arguments.expect)}
    options = dict(arguments.option)
    _print_json(
        **refresh_from_files(
            _setup_namespace(arguments), *feed_args, rules, **options
        )._asdict()
    )


def _setup(arguments: Arguments) -> None:
    """Create the namespace if it does not exist and complete any interrupted overwrite."""
    _print_json(location=_setup_namespace(arguments).folder.path)


def _bronze(arguments: Arguments) -> None:
    """Overwrite the bronze table with the rows from the source files."""
    namespace = _setup_namespace(arguments)
    source = arguments.source
    raw_df = incremental.read_landed_rows(
        namespace, source, arguments.format, **dict(arguments.option)
    )
    _print_json(
        bronze_rows=incremental.load_bronze(
            namespace, raw_df, source, arguments.run_time
        )
    )


def _silver(arguments: Arguments) -> None:
    """Validate the bronze table, overwrite the errors table and upsert into silver."""
    namespace = _setup_namespace(arguments)
    reject_rules = dict(arguments.reject)
    error_rows, silver_rows = incremental.update_silver(
        namespace, arguments.run_time, reject_rules
    )
    _print_json(error_rows=error_rows, silver_rows=silver_rows)


def _gold(arguments: Arguments) -> None:
    """Rebuild both gold summaries from the silver table."""
    category_count, region_count = incremental.refresh_gold(_setup_namespace(arguments))
    _print_json(revenue_categories=category_count, regions=region_count)


def _report(arguments: Arguments) -> None:
    """Show both gold summaries in descending order, followed by the quarantined rows."""
    namespace = _setup_namespace(arguments)
    tables = namespace.tables
    for df in (
        rank_summary(namespace.read(tables.revenue), "total_revenue", "rank"),
        rank_summary(namespace.read(tables.units), "total_units_sold", "rank"),
        namespace.read(tables.errors).select(
            KEY, "amount", "error_reason", "quarantined_at"
        ),
    ):
        df.show(arguments.rows, truncate=60)


def _replay(arguments: Arguments) -> None:
    """Repair quarantined rows and load those that now pass validation into silver and gold."""
    repairs = dict(arguments.repair)
    reject_rules = dict(arguments.reject)
    namespace = _setup_namespace(arguments)
    log_df = replay_quarantine(
        namespace, repairs or standard_repairs(), arguments.run_time, reject_rules
    )
    _print_json(**dict(sorted(log_df.groupBy("action").count().collect())))


def _adopt(arguments: Arguments) -> None:
    """Start managing any of the five tables created by another tool, keeping the originals."""
    namespace = _build_namespace(arguments)
    _print_json(adopted=namespace.adopt(*namespace.tables))


def _compact(arguments: Arguments) -> None:
    """Compact the upserts to silver, or to a streaming table, into a single set of files."""
    namespace = _setup_namespace(arguments)
    name = arguments.name or namespace.tables.silver
    buckets = arguments.buckets or BucketSize()
    _print_json(expired=KeyedTable(namespace, name, KEY, buckets).compact())


def _superseded(arguments: Arguments) -> None:
    """List superseded version folders past the retention period, for a cleanup job to delete."""
    namespace = _setup_namespace(arguments)
    for folder in namespace.superseded(older_than=namespace.retention):
        print(folder.path)


def _stream(arguments: Arguments) -> None:
    """Run a streaming job over a landing area with one `feed_date=<day>` folder per feed."""
    runner = StreamRunner(_setup_namespace(arguments), arguments.interval)
    options = dict(arguments.option)
    stream_df = landed_stream(
        runner.namespace.spark, arguments.source, arguments.format, **options
    )
    runner.run(_STREAM_JOBS[arguments.job], stream_df)


def _queries(arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _query(arguments: Arguments) -> None:
    """Run a built-in query on a dataset and show or write the result."""
    result_df = get_builtin_queries()[arguments.name](
        _get_spark_session(), arguments.data
    )
    if arguments.output:
        result_df.write.mode("errorifexists").parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=60)


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("tillbook").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _setup_namespace(arguments: Arguments) -> Namespace:
    return incremental.setup_namespace(_build_namespace(arguments))


def _build_namespace(arguments: Arguments) -> Namespace:
    tables = TableNames(
        *(getattr(arguments, f"{role}_table") for role in TableNames._fields)
    )
    retention = timedelta(hours=arguments.retention_hours)
    return Namespace(
        _get_spark_session(), arguments.namespace, arguments.location, retention, tables
    )


def _print_json(**fields: object) -> None:
    print(json.dumps(fields))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    table_args, source_args, time_args, validation_args, display_args = parent_parsers
    repeatable = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    table_args.add_argument(
        "--namespace", required=True, help="schema or catalog.schema"
    )
    table_args.add_argument(
        "--location", help="folder of a new namespace (default: in the warehouse)"
    )
    for role, name in TableNames()._asdict().items():
        table_args.add_argument(
            f"--{role}-table", default=name, metavar="NAME", help=f"default: {name}"
        )
    table_args.add_argument(
        "--retention-hours",
        type=float,
        default=RETENTION / timedelta(hours=1),
        help="how long replaced rows stay for their readers (default: %(default)s)",
    )
    source_args.add_argument(
        "--source", required=True, help="a landed file, or a folder of them"
    )
    source_args.add_argument("--format", choices=["json", "csv"], default="json")
    source_args.add_argument(
        "--option", **repeatable, help="for Spark's reader, as in multiLine=false"
    )
    validation_args.add_argument(
        "--reject", **repeatable, help="a further fault, as SQL on the raw fields"
    )
    time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time to stamp on rows (default: now)",
    )
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        "tillbook", description="Keep transaction tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, table_args, source_args, time_args, validation_args)
    refresh = add_command("refresh", _refresh, table_args, source_args, time_args)
    refresh.add_argument(
        "--expect", **repeatable, help="a further expectation, as SQL on silver"
    )
    add_command("setup", _setup, table_args)
    add_command("bronze", _bronze, table_args, source_args, time_args)
    add_command("silver", _silver, table_args, time_args, validation_args)
    add_command("gold", _gold, table_args)
    add_command("report", _report, table_args, display_args)
    replay = add_command("replay", _replay, table_args, time_args, validation_args)
    replay.add_argument(
        "--repair", **repeatable, help="a raw field and its repaired text, as SQL"
    )
    add_command("adopt", _adopt, table_args)
    compact = add_command("compact", _compact, table_args)
    compact.add_argument("name", nargs="?", help="the table (default: silver)")
    compact.add_argument(
        "--buckets", type=int, help="default: as many as suit the table's size"
    )
    add_command("superseded", _superseded, table_args)
    stream = add_command("stream", _stream, table_args, source_args)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--interval", help='such as "1 minute" (default: catch up, then stop)'
    )
    add_command("queries", _queries)
    query = add_command("query", _query, display_args)
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder with the four input tables"
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
