"""Run the jobs from a shell or scheduler, as ``python -m shopwire`` or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from shopwire.functions.times import utc
from shopwire.maintenance.compaction import compact_event_files, compact_table
from shopwire.maintenance.daily_revenue import DailyRevenue
from shopwire.maintenance.erasure import erase_users
from shopwire.maintenance.load_cycle import run_load_cycle
from shopwire.maintenance.recovery import (
    backfill_column,
    reconcile_archive,
    replay_archive,
    restore_from_archive,
)
from shopwire.maintenance.redrive import redrive_outcomes, redrive_rejects
from shopwire.maintenance.retention import expire_days
from shopwire.maintenance.time_travel import query_snapshots
from shopwire.model import ACTIVITY, INVENTORY, ORDERS, SPECS, column
from shopwire.plans.catalog import PLANS
from shopwire.session import build_session
from shopwire.sources.archive import Archive, read_event_files, scan_event_files
from shopwire.sources.datasets import CATALOG_PREFIX
from shopwire.sources.files import exists
from shopwire.sources.loads import range_load_id
from shopwire.sources.messages import (
    BROKER_CLOCK,
    MESSAGE_SCHEMA,
    MessageFields,
    read_message_stream,
)
from shopwire.sources.warehouse import Warehouse
from shopwire.streaming.activity import ActivityWindows, UserSessions
from shopwire.streaming.ingest import start_ingest
from shopwire.streaming.monitoring import ErrorRate
from shopwire.streaming.orders import OrderStatus, OrdersWithRecentViews, StalledOrders
from shopwire.streaming.redeliveries import StockLevels, UniqueEvents

VIEWS = {
    "order_status": OrderStatus,
    "stock_levels": StockLevels,
    "unique_events": UniqueEvents,
    "error_rate": ErrorRate,
    "activity_windows": ActivityWindows,
    "user_sessions": UserSessions,
    "orders_with_recent_views": OrdersWithRecentViews,
    "stalled_orders": StalledOrders,
}
# The views that can start from the rows of an event table.
_VIEW_HISTORY_SPECS = {"order_status": ORDERS, "stock_levels": INVENTORY}

_SPECS_BY_EVENT_TYPE = {spec.event_type: spec for spec in SPECS}

# How to read a plan's parameter, by the type of its default. Anything else is text.
_PARAMETER_PARSERS = {
    datetime: utc,
    date: date.fromisoformat,
    int: int,
    float: float,
    bool: json.loads,
    tuple: lambda text: tuple(text.split(",")),
}


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream messages into the event tables, the archive and the reject log."""
    clock = BROKER_CLOCK if args.clock == "broker" else None
    sinks = (Warehouse(spark, args.namespace, args.tables), _open_archive(spark, args))
    query = start_ingest(
        _open_message_stream(spark, args), *sinks, args.checkpoint, clock, args.interval
    )
    query.awaitTermination()


def seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a new live view from the history in its event table."""
    history = _open_warehouse(spark, args).table(_VIEW_HISTORY_SPECS[args.view]).read()
    VIEWS[args.view](spark, args.folder).load_history(history)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view up to date from the message stream."""
    view = VIEWS[args.view](spark, args.folder)
    view.start(_open_message_stream(spark, args), args.interval).awaitTermination()
    _save_or_show(view.read(), args)


def fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a live view's batches, and print the folders that may then be expired."""
    for folder in VIEWS[args.view](spark, args.folder).fold():
        print(folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the tables in Spark SQL, as they are and as they stood within the last week."""
    warehouse = _open_warehouse(spark, args)
    tables = {spec.table: rows for spec, rows in warehouse.read_tables().items()}
    tables["rejected_records"] = warehouse.rejects.read()
    snapshots = {f"{table}_then": (table, args.as_of) for table in tables if args.as_of}
    snapshots |= {name: (table, utc(instant)) for name, table, instant in args.snapshot}
    _save_or_show(query_snapshots(spark, args.query, tables, snapshots), args)


def cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a backlog, redrive its rejects, compact its days and refresh the revenue summary."""
    backlog = spark.read.schema(MESSAGE_SCHEMA).parquet(args.backlog)
    warehouse = Warehouse(spark, args.namespace, args.tables)
    revenue = DailyRevenue(spark, f"{args.tables}/daily_revenue")
    run_load_cycle(backlog, warehouse, revenue, _open_archive(spark, args))
    if args.fold:
        revenue.orders.fold()


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a table's old days, after adding to the archive whatever of them it lacks."""
    table = _open_warehouse(spark, args).table(_SPECS_BY_EVENT_TYPE[args.event_type])
    _save_or_show(expire_days(table, _open_archive(spark, args), args.keep_from), args)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on the stored tables."""
    _run_plan(spark, CATALOG_PREFIX + _open_warehouse(spark, args).namespace, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a folder of Parquet exports."""
    _run_plan(spark, args.data, args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the days that are scattered over many loads."""
    warehouse = _open_warehouse(spark, args)
    for spec in SPECS:
        days = compact_table(warehouse.table(spec), args.max_loads)
        print(f"{spec.table}: {len(days)} days rewritten")


def redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair rejected messages and load those that then pass."""
    warehouse = _open_warehouse(spark, args)
    redrive_rejects(warehouse, _open_archive(spark, args))
    _save_or_show(
        redrive_outcomes(warehouse).groupBy("reason_before", "reason_after").count(),
        args,
    )


def scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the archived events of one type and range of ingestion time, however old."""
    _save_or_show(
        _open_archive(spark, args).scan([args.event_type], args.start, args.end), args
    )


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a range of an older archive, which has one file per event, into the archive."""
    period = {"start": args.start, "end": args.end}
    files = scan_event_files(read_event_files(spark, args.files, **period), **period)
    set_aside = Warehouse(spark, args.namespace, args.tables).set_aside
    compact_event_files(
        files, _open_archive(spark, args), set_aside, range_load_id("migrate", **period)
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the hours of a range in which the tables and the archive disagree."""
    files = _open_archive(spark, args).scan(start=args.start, end=args.end)
    hours = reconcile_archive(
        files, _open_warehouse(spark, args).read_tables(), args.start, args.end
    )
    _save_or_show(hours.filter("only_in_table > 0 OR only_in_archive > 0"), args)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make one table agree with the archive over a range of ingestion time."""
    warehouse = _open_warehouse(spark, args)
    spec = _SPECS_BY_EVENT_TYPE[args.event_type]
    files = _open_archive(spark, args).scan([spec.event_type], args.start, args.end)
    _save_or_show(
        restore_from_archive(files, warehouse, spec, args.start, args.end), args
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all three tables from the whole archive."""
    replay_archive(
        _open_archive(spark, args).scan(), Warehouse(spark, args.namespace, args.tables)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a column to a table and fill it from the archive."""
    table = _open_warehouse(spark, args).table(_SPECS_BY_EVENT_TYPE[args.event_type])
    field = column(args.key, DataType.fromDDL(args.type), args.description)
    backfill_column(
        table.read(), _open_archive(spark, args).scan([args.event_type]), table, field
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take users out of the tables and a copy of the archive, and print the folders to destroy."""
    warehouse = _open_warehouse(spark, args)
    archive = _open_archive(spark, args)
    is_inside = args.new_archive.startswith(f"{archive.root.rstrip('/')}/")
    if is_inside or exists(spark, args.new_archive):
        raise SystemExit("--new-archive must be a new folder outside --archive")

    def copy_archive(files: DataFrame, _: set[str | None]) -> None:
        copy = replace(archive, root=args.new_archive)
        compact_event_files(scan_event_files(files), copy, warehouse.set_aside)

    user_ids = spark.read.text(args.users).filter("value != ''")
    _save_or_show(erase_users(user_ids, warehouse, archive.scan(), copy_archive), args)
    for spec in (ORDERS, ACTIVITY):
        for folder in warehouse.table(spec).superseded_folders():
            print(folder)
    print(archive.root)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the table folders that are no longer read and may be expired."""
    warehouse = _open_warehouse(spark, args)
    for spec in SPECS:
        for folder in warehouse.table(spec).superseded_folders():
            print(folder)


def plans() -> None:
    """List the plans."""
    for name, plan in PLANS.items():
        print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shopwire").setLevel(logging.INFO)
    if args.job is plans:
        plans()
    else:
        args.job(build_session(f"shopwire {args.job.__name__}"), args)


def _build_parser() -> argparse.ArgumentParser:
    source, tables, archive, period, plan, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--source", help="folder, glob or Kafka topic, if the format needs one"
    )
    source.add_argument(
        "--format", default="parquet", help="or text, kafka or any other installed"
    )
    source.add_argument(
        "--schema", help="of the source's records, if the format needs one"
    )
    source.add_argument(
        "--field",
        **_key_value_option_kwargs("SQL for message_id, publish_time or value"),
    )
    source.add_argument(
        "--option", **_key_value_option_kwargs("an option for Spark's stream reader")
    )
    source.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )

    tables.add_argument(
        "--namespace", required=True, help="catalog namespace of the tables"
    )
    tables.add_argument(
        "--tables", required=True, help="absolute path or URI of their folder"
    )

    archive.add_argument("--archive", required=True, help="root folder of the archive")
    archive.add_argument(
        "--by-minute", action="store_true", help="folder it by minute, not hour"
    )
    archive.add_argument(
        "--compression", default="none", help="codec of its files, such as gzip"
    )

    period.add_argument("--start", type=utc, required=True, help="inclusive, ISO 8601")
    period.add_argument("--end", type=utc, required=True, help="exclusive, ISO 8601")

    plan.add_argument("plan", choices=PLANS, metavar="PLAN")
    plan.add_argument(
        "--set",
        **_key_value_option_kwargs(
            "a parameter of the plan; an empty value means none"
        ),
    )

    result.add_argument(
        "--save", help="write the result to this new folder, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="shopwire")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(job.__name__, parents=groups, help=job.__doc__)
        options.set_defaults(job=job)
        return options

    options = command(ingest, source, tables, archive)
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    options.add_argument(
        "--clock", choices=["now", "broker"], default="now", help="stamp to use"
    )

    for options, views in (
        (command(seed, tables), _VIEW_HISTORY_SPECS),
        (command(follow, source, result), VIEWS),
        (command(fold), VIEWS),
    ):
        options.add_argument("view", choices=views)
        options.add_argument(
            "--folder", required=True, help="where the view keeps its state"
        )

    options = command(cycle, tables, archive)
    options.add_argument("--backlog", required=True, help="Parquet files of messages")
    options.add_argument(
        "--fold", action="store_true", help="merge the summary's order log too"
    )
    options = command(expire, tables, archive, result)
    options.add_argument("event_type", choices=_SPECS_BY_EVENT_TYPE)
    options.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, help="first day"
    )
    options = command(erase, tables, archive, result)
    options.add_argument(
        "--users", required=True, help="text files with one user id a line"
    )
    options.add_argument(
        "--new-archive", required=True, help="root of the archive from now on"
    )

    options = command(sql, tables, result)
    options.add_argument(
        "query", help="with the tables' plain names, such as order_events"
    )
    options.add_argument(
        "--as-of", type=utc, help="a past instant, to be read as TABLE_then"
    )
    snapshot = {
        "nargs": 3,
        "metavar": ("NAME", "TABLE", "INSTANT"),
        "help": "a further past table",
    }
    options.add_argument("--snapshot", action="append", default=[], **snapshot)

    command(plans)
    command(report, plan, tables, result)
    command(run, plan, result).add_argument(
        "--data", required=True, help="the folder of exports"
    )

    command(compact, tables).add_argument(
        "--max-loads", type=int, default=1, help="loads that a day may keep"
    )
    command(superseded, tables)
    command(redrive, tables, archive, result)
    command(scan, archive, period, result).add_argument(
        "event_type", choices=_SPECS_BY_EVENT_TYPE
    )
    command(migrate, tables, archive, period).add_argument(
        "--files", required=True, help="root of the folders TYPE/YYYY/MM/DD/HH/mm"
    )
    command(reconcile, tables, archive, period, result)
    command(restore, tables, archive, period, result).add_argument(
        "event_type", choices=_SPECS_BY_EVENT_TYPE
    )
    command(replay, tables, archive)

    options = command(backfill, tables, archive)
    options.add_argument("event_type", choices=_SPECS_BY_EVENT_TYPE)
    options.add_argument(
        "key", help="the top-level key of the messages that becomes a column"
    )
    options.add_argument(
        "--type", default="string", help="or bigint, double or timestamp"
    )
    options.add_argument("--description", required=True, help="what the column holds")
    return parser


def _key_value_option_kwargs(meaning: str) -> dict:
    """The settings of a repeatable NAME=VALUE option."""

    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return dict(
        action="append", default=[], type=pair, metavar="NAME=VALUE", help=meaning
    )


def _run_plan(spark: SparkSession, data_dir: str, args: argparse.Namespace) -> None:
    plan = PLANS[args.plan]
    parameters = {name: _parse_parameter(plan, name, text) for name, text in args.set}
    _save_or_show(plan(spark, data_dir, **parameters), args)


def _parse_parameter(plan: Callable, name: str, text: str) -> object:
    defaults = plan.__kwdefaults__ or {}
    if name not in defaults:
        raise SystemExit(
            f"{plan.__name__} has no parameter {name}; it takes {sorted(defaults)}"
        )
    return _PARAMETER_PARSERS.get(type(defaults[name]), str)(text) if text else None


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=60)


def _open_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fields = MessageFields(**dict(args.field)) if args.field else None
    return read_message_stream(
        spark,
        args.source,
        args.format,
        schema=args.schema,
        fields=fields,
        **dict(args.option),
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.namespace, args.tables)


def _open_archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    return Archive(spark, args.archive, args.by_minute, args.compression)
