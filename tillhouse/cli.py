"""Refresh and query a retail data warehouse."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import find_queries
from tillhouse.jobs import clean, daily, ingest, net_sales, publish, transform
from tillhouse.metrics.model import MetricModel
from tillhouse.plans.bronze import BRONZE_TABLES
from tillhouse.plans.sales_metrics import SALES_METRICS
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.streams import watch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, appends, customers, totals

_LAYERS = ("bronze", "silver", "gold", "semantic")
_STREAMS = {
    "fact-sales": appends.append_sales_facts,
    "fact-inventory": appends.append_inventory_facts,
    "opportunities": appends.append_opportunity_updates,
    "products": appends.append_distinct_products,
    "dim-customer": customers.maintain_dim_customer,
    "hourly-revenue": totals.track_hourly_revenue,
    "sales-quality": totals.track_sales_quality,
    "low-stock-alerts": alerts.raise_low_stock_alerts,
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.target, **{layer: getattr(options, layer) for layer in _LAYERS}
    )


def _database(spark: SparkSession, options: Namespace) -> Database | None:
    return (
        Database(spark, **json.loads(options.database.read_text()))
        if options.database
        else None
    )


def _daily_refresh(spark: SparkSession, options: Namespace) -> None:
    """Ingest all sources, refresh silver and gold, then the dashboard."""
    warehouse = _warehouse(spark, options)
    feeds = Feeds(spark, options.feeds)
    daily.run_daily_refresh(
        warehouse,
        feeds,
        options.sales_folder,
        _database(spark, options),
        options.files_only,
    )
    if options.ledger:
        daily.record_run(warehouse)


def _ingest_crm(spark: SparkSession, options: Namespace) -> None:
    """Merge CRM rows into bronze."""
    ingest.ingest_crm(
        _warehouse(spark, options), Feeds(spark, options.feeds), options.cumulative
    )


def _ingest_database(spark: SparkSession, options: Namespace) -> None:
    """Ingest product and inventory changes into bronze."""
    source = _database(spark, options) or Feeds(spark, options.feeds)
    ingest.ingest_database(
        _warehouse(spark, options), source, timedelta(options.look_back)
    )


def _full_sync(spark: SparkSession, options: Namespace) -> None:
    """Apply a full snapshot to a bronze table, capturing hard deletes."""
    snapshot_df = spark.read.parquet(options.export)
    ingest.full_sync(
        _warehouse(spark, options),
        BRONZE_TABLES[options.table],
        snapshot_df,
        options.taken_at,
    )


def _publish_changes(spark: SparkSession, options: Namespace) -> None:
    """Append a bronze table's latest row-level changes to its change feed."""
    ingest.publish_changes(_warehouse(spark, options), BRONZE_TABLES[options.table])


def _refresh_tables(spark: SparkSession, options: Namespace) -> None:
    """Load new sales and refresh silver and gold."""
    lines_df = (
        Feeds(spark, options.feeds).read("pos_transactions") if options.feeds else None
    )
    transform.refresh_tables(
        _warehouse(spark, options), options.sales_folder, lines_df, options.rebuild
    )


def _book_journal(spark: SparkSession, options: Namespace) -> None:
    """Merge POS journal lines into the net sales table."""
    net_sales.book_journal(
        _warehouse(spark, options), Feeds(spark, options.feeds).read("pos_journal")
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine the bronze rows dropped by the silver data quality rules."""
    warehouse = _warehouse(spark, options)
    clean.store_quarantine(
        warehouse,
        {table: warehouse.bronze.read(table.source) for table in SILVER_TABLES},
    )


def _publish_model(spark: SparkSession, options: Namespace) -> None:
    """Publish a metric model, by default the built-in sales metrics."""
    model = (
        MetricModel.from_json(options.definition.read_text())
        if options.definition
        else SALES_METRICS
    )
    publish.publish_model(_warehouse(spark, options), model, options.model)


def _refresh_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute and store all dashboard tiles from a published model."""
    publish.refresh_dashboard(_warehouse(spark, options), options.model)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over new Parquet files in a folder."""
    stream = watch_folder(
        spark,
        options.folder,
        spark.read.parquet(options.folder).schema,
        options.files_per_batch,
    )
    _STREAMS[options.job](_warehouse(spark, options), stream)


def _describe(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the control totals of the stored tables."""
    return transform.describe_tables(_warehouse(spark, options))


def _metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query a published metric model at any grain."""
    view = publish.open_model(_warehouse(spark, options), options.model)
    return view.query(options.by, options.measures, top=options.top)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL query over the stored tables, registered as views such as gold_fact_sales."""
    warehouse = _warehouse(spark, options)
    for layer in _LAYERS:
        getattr(warehouse, layer).create_views(layer)
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, audit, model or backfill straight from the feeds."""
    return find_queries()[options.name](spark, options.feeds)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    feeds_help = "folder with one Parquet dataset per feed"
    sales_help = "folder in which sales CSV files arrive"
    database_help = (
        "JSON file with the JDBC url, and optionally tables, options and connections"
    )

    target_parser = ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target", required=True, help="root folder of the warehouse"
    )
    for layer in _LAYERS:
        target_parser.add_argument(
            f"--{layer}", default=layer, help=f"name of the {layer} layer"
        )
    model_parser = ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--model", default=publish.MODEL_NAME, help="name of the published model"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show when there is no --output"
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        return command_parser

    subparser = add_command("daily-refresh", _daily_refresh, target_parser)
    subparser.add_argument("--feeds", required=True, help=feeds_help)
    subparser.add_argument("--sales-folder", help=sales_help)
    subparser.add_argument("--database", type=Path, help=database_help)
    subparser.add_argument(
        "--files-only", action="store_true", help="ignore the feed of parsed sale lines"
    )
    subparser.add_argument(
        "--ledger", action="store_true", help="record what the run loaded and published"
    )

    subparser = add_command("ingest-crm", _ingest_crm, target_parser)
    subparser.add_argument("--feeds", required=True, help=feeds_help)
    subparser.add_argument(
        "--cumulative",
        action="store_true",
        help="skip rows that arrived before the last run's",
    )

    subparser = add_command("ingest-database", _ingest_database, target_parser)
    subparser.add_argument(
        "--look-back",
        type=float,
        default=0,
        help="days before the saved cursor to pull again",
    )
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help=feeds_help)
    source_group.add_argument("--database", type=Path, help=database_help)

    subparser = add_command("full-sync", _full_sync, target_parser)
    subparser.add_argument("table", choices=BRONZE_TABLES)
    subparser.add_argument(
        "--export", required=True, help="Parquet dataset with one row per key"
    )
    subparser.add_argument(
        "--taken-at",
        required=True,
        type=_parse_utc_time,
        help="ISO time of the export, by default in UTC",
    )

    add_command("publish-changes", _publish_changes, target_parser).add_argument(
        "table", choices=BRONZE_TABLES
    )

    subparser = add_command("refresh-tables", _refresh_tables, target_parser)
    subparser.add_argument("--feeds", help=feeds_help)
    subparser.add_argument("--sales-folder", help=sales_help)
    subparser.add_argument(
        "--rebuild", action="store_true", help="clean and match all stored rows again"
    )

    add_command("quarantine", _quarantine, target_parser)
    add_command("book-journal", _book_journal, target_parser).add_argument(
        "--feeds", required=True, help=feeds_help
    )
    add_command(
        "publish-model", _publish_model, target_parser, model_parser
    ).add_argument("--definition", type=Path, help="model as JSON")
    add_command("refresh-dashboard", _refresh_dashboard, target_parser, model_parser)

    subparser = add_command("stream", _stream, target_parser)
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "--folder",
        required=True,
        help="folder in which the feed's Parquet files arrive",
    )
    subparser.add_argument("--files-per-batch", type=int)

    add_command("describe", _describe, target_parser, output_parser)
    add_command("sql", _sql, target_parser, output_parser).add_argument("statement")

    subparser = add_command(
        "metrics", _metrics, target_parser, model_parser, output_parser
    )
    subparser.add_argument("--by", nargs="+", default=[], help="dimensions")
    subparser.add_argument("--measures", nargs="+", default=[], help="by default all")
    subparser.add_argument(
        "--top", type=int, help="keep only the groups that lead in the first measure"
    )

    subparser = add_command("query", _query, output_parser)
    subparser.add_argument(
        "name", choices=find_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("--feeds", required=True, help=feeds_help)
    return parser
