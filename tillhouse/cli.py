"""Run the warehouse's jobs. A failed job exits with an error, and is safe to run again."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.audits import queries as audits
from tillhouse.audits.files import reconcile
from tillhouse.identity import queries as identity
from tillhouse.learning import queries as learning
from tillhouse.operators import queries as steps
from tillhouse.operators.intake import ingestion_watermark
from tillhouse.plans import (
    ingestion,
    maintenance,
    nightly,
    publishing,
    retention,
    star_load,
)
from tillhouse.plans import queries as trials
from tillhouse.reports import queries as reports
from tillhouse.session import build_session
from tillhouse.sources import queries as sources
from tillhouse.sources.jdbc_store import Database, JdbcStore
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.parquet_store import ParquetStore
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Star, Warehouse
from tillhouse.streaming import loading
from tillhouse.streaming import queries as streams
from tillhouse.streaming.live_tables import LIVE_TABLES
from tillhouse.streaming.runner import table_stream
from tillhouse.tables import (
    BRONZE,
    FACTS,
    INGESTED_TABLES,
    INGESTION_LOG,
    INGESTION_STATE,
    LOADED_TABLES,
    QUARANTINED_FILES,
    QUARANTINED_ROWS,
    Table,
)

PASSWORD_ENV_VAR = "TILLHOUSE_JDBC_PASSWORD"

Command = Callable[[Warehouse, Namespace], object]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        steps,
        trials,
        sources,
        streams,
        reports,
        analytics,
        audits,
        identity,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_MAINTENANCE_TASKS = {
    "statuses": maintenance.merge_statuses,
    "customers": maintenance.refresh_customers,
    "customer-history": maintenance.rebuild_customer_history,
    "date-keys": maintenance.repair_date_keys,
    "spelling-variants": maintenance.merge_spelling_variants,
    "bronze-loads": maintenance.repair_bronze_loads,
    "daily-sales": lambda tables: maintenance.refresh_daily_sales(
        tables.read(FACTS), tables
    ),
}

_APPENDED_TABLES = {table.name: table for table in (*INGESTED_TABLES, *LOADED_TABLES)}
_LIVE_TABLES = {live_table.table.name: live_table for live_table in LIVE_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(f"tillhouse {args.command}")
    args.run(_build_warehouse(spark, args), args)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new CSV files from a landing folder into bronze."""
    ingestion.ingest_new_files(args.input, warehouse, args.write_mode)


def _reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile a landing folder with the audit log and bronze, and list mismatched files."""
    read = warehouse.tables.read
    listing = LandingFolder(warehouse.spark, args.input).listing()
    watermark = ingestion_watermark(read(INGESTION_STATE))
    file_statuses = reconcile(listing, watermark, read(INGESTION_LOG), read(BRONZE))
    _show_or_save(file_statuses.filter("status != 'ok'"), args)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load bronze into the star schema."""
    star_load.load_star(warehouse)


def _nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new files, then load the star schema."""
    nightly.run_nightly(args.input, warehouse)


def _readmit(warehouse: Warehouse, args: Namespace) -> None:
    """Reprocess quarantined rows that failed validation only on case or whitespace."""
    star_load.readmit_rejects(warehouse)


def _maintain(warehouse: Warehouse, args: Namespace) -> None:
    """Run a maintenance task to update fact, dimension or derived tables."""
    _MAINTENANCE_TASKS[args.task](warehouse.tables)


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase the names and contact details of inactive customers."""
    retention.erase_inactive_customer_pii(warehouse.tables, timedelta(args.after_days))


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table's small appends into one write. The table must have no concurrent writers."""
    if args.table in _LIVE_TABLES:
        _LIVE_TABLES[args.table].compact(warehouse.tables)
    else:
        warehouse.tables.compact(_APPENDED_TABLES[args.table])


def _superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List folders of Parquet files superseded by later writes, without deleting them."""
    derived_tables = [
        *maintenance.DERIVED_TABLES,
        *(live_table.table for live_table in LIVE_TABLES),
    ]
    for store, tables in [
        (warehouse.tables, [*_APPENDED_TABLES.values(), *derived_tables]),
        (warehouse.quarantine, [QUARANTINED_FILES, QUARANTINED_ROWS]),
    ]:
        for table in tables:
            for folder in store.superseded(table):
                print(folder)


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Save the standard reports."""
    target = ParquetStore(warehouse.spark, args.output)
    publishing.save_reports(Star.in_store(warehouse.tables), target)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the star schema to a new folder as one denormalized table."""
    publishing.export_flat_sales(Star.in_store(warehouse.tables), args.output)


def _stream_ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest CSV files as they land."""
    trigger_args = args.every, args.files_per_batch
    loading.start_ingestion(
        args.input, warehouse, args.checkpoint, *trigger_args
    ).awaitTermination()


def _stream_load(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load the bronze rows that arrived since the last batch."""
    bronze = _read_table_stream(BRONZE, warehouse, args)
    loading.start_star_load(
        bronze, warehouse, args.checkpoint, args.every
    ).awaitTermination()


def _stream_table(warehouse: Warehouse, args: Namespace) -> None:
    """Run the streaming query that updates a live table."""
    live_table = _LIVE_TABLES[args.table]
    source_stream = _read_table_stream(live_table.source, warehouse, args)
    live_table.start(
        source_stream, warehouse.tables, args.checkpoint, args.every
    ).awaitTermination()


def _read_table_stream(
    table: Table, warehouse: Warehouse, args: Namespace
) -> DataFrame:
    tables_dir = _tables_dir(args)
    return table_stream(
        warehouse.spark, tables_dir, table, args.checkpoint, args.files_per_batch
    )


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Show or save a report, audit, analysis or dry run without modifying the warehouse."""
    _show_or_save(QUERIES[args.name](warehouse.spark, _tables_dir(args)), args)


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _tables_dir(args: Namespace) -> str:
    if args.jdbc_url:
        raise SystemExit(f"'{args.command}' needs Parquet tables, not a database.")
    return args.tables or f"{args.warehouse}/tables"


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        tables=_tables(spark, args),
        quarantine=ParquetStore(
            spark, args.quarantine or f"{args.warehouse}/quarantine"
        ),
        report_dir=args.quality or f"{args.warehouse}/quality",
    )


def _tables(spark: SparkSession, args: Namespace) -> TableStore:
    if not args.jdbc_url:
        return ParquetStore(spark, _tables_dir(args))
    jdbc_options = dict(args.jdbc_option)
    if PASSWORD_ENV_VAR in os.environ:
        jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
    return JdbcStore(
        spark, Database(args.jdbc_url, jdbc_options, table_names=dict(args.rename))
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    storage_parser = ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds everything"
    )
    for name in ("tables", "quarantine", "quality"):
        storage_parser.add_argument(
            f"--{name}", metavar="DIR", help=f"instead of WAREHOUSE/{name}"
        )
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    storage_parser.add_argument(
        "--jdbc-url", help=f"keep tables in a database; see ${PASSWORD_ENV_VAR}"
    )
    storage_parser.add_argument(
        "--jdbc-option",
        **key_value_kwargs,
        help="one of Spark's JDBC options, such as user",
    )
    storage_parser.add_argument(
        "--rename", **key_value_kwargs, help="the name that a table has in the database"
    )

    landing_parser = ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--input", required=True, help="the folder in which CSV files land"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument("--output", required=True, help="the folder to write to")
    result_parser = ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--output", help="save the whole result as Parquet in this new folder"
    )
    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="this stream's own progress folder"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=2_000, help="default: %(default)s"
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, storage_parser]
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, landing_parser)
    ingest_parser.add_argument(
        "--write-mode", choices=ingestion.WRITE_MODES, default="append"
    )
    add_command("reconcile", _reconcile, landing_parser, result_parser)
    add_command("load", _load)
    add_command("nightly", _nightly, landing_parser)
    add_command("readmit", _readmit)
    add_command("maintain", _maintain).add_argument("task", choices=_MAINTENANCE_TASKS)
    add_command("erase", _erase).add_argument("--after-days", type=int, required=True)
    add_command("compact", _compact).add_argument(
        "table", choices=[*_APPENDED_TABLES, *_LIVE_TABLES]
    )
    add_command("superseded", _superseded)
    add_command("report", _report, output_parser)
    add_command("export", _export, output_parser)
    add_command("stream-ingest", _stream_ingest, landing_parser, stream_parser)
    add_command("stream-load", _stream_load, stream_parser)
    add_command("stream-table", _stream_table, stream_parser).add_argument(
        "table", choices=_LIVE_TABLES
    )
    query_parser = add_command("query", _query, result_parser)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    return parser
