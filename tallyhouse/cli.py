"""Build, maintain and report on a warehouse of sales tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans import incremental, maintenance, scoring, training
from tallyhouse.plans.ingest import ingest_exports
from tallyhouse.plans.refresh import refresh_warehouse, summarize_warehouse
from tallyhouse.plans.reporting import REPORTS, run_sql_query
from tallyhouse.plans.settings import Settings
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import start_session
from tallyhouse.sources.inputs import read_source, stream_feed
from tallyhouse.sources.tables import CUSTOMERS, SILVER
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import customers, layers, returns, revenue, sessions

STREAMS = {
    "bronze_ingest": layers.bronze_ingest,
    "silver_upsert": layers.silver_upsert,
    "daily_metrics": layers.daily_metrics,
    "hourly_revenue": revenue.hourly_revenue,
    "segment_revenue": revenue.segment_revenue,
    "customer_metrics": customers.customer_metrics,
    "buying_sessions": sessions.buying_sessions,
    "quick_returns": returns.quick_returns,
}

PREDICTIONS = {
    "churn": training.score_churn,
    "value": training.forecast_value,
    "recommendations": training.recommend_products,
    "demand": training.forecast_demand,
}


def refresh(args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and the five gold tables from raw invoice lines."""
    warehouse = _create_warehouse(args)
    settings = Settings.of(warehouse)
    if args.conventional_scores is not None:
        settings = replace(settings, conventional_scores=args.conventional_scores)
    refresh_warehouse(
        args.source, warehouse, settings, args.format, args.extra_fields, args.resume
    )
    summarize_warehouse(warehouse).show(truncate=False)


def ingest(args: argparse.Namespace) -> None:
    """Load a folder of CSV exports into the raw table, setting malformed records aside."""
    ingest_exports(args.exports, _create_warehouse(args))


def merge(args: argparse.Namespace) -> None:
    """Bring all seven tables up to date with new and corrected lines."""
    warehouse = _create_warehouse(args)
    further = [args.extra_fields, "" if args.format == "csv" else "message_id bigint"]
    delivery = read_source(
        warehouse.spark, args.source, args.format, ", ".join(filter(None, further))
    )
    incremental.apply_delivery(warehouse, delivery)


def erase(args: argparse.Namespace) -> None:
    """Erase from all tables the customers whose retention period has run out."""
    maintenance.erase_expired_customers(_create_warehouse(args), args.retention_days)


def compact(args: argparse.Namespace) -> None:
    """Merge the small files of the named tables, or of all."""
    warehouse = _create_warehouse(args)
    stored = {table.name: table for table in warehouse.tables()}
    if unknown := set(args.tables) - set(stored):
        raise SystemExit(f"the warehouse has no table {', '.join(sorted(unknown))}")
    for name in args.tables or stored:
        maintenance.compact(warehouse, stored[name], args.target_mb * 2**20)


def backfill(args: argparse.Namespace) -> None:
    """Restate one month of the country table from silver."""
    incremental.backfill_geography(
        _create_warehouse(args), args.month.year, args.month.month
    )


def stream(args: argparse.Namespace) -> None:
    """Run a stream job over the feed files that arrive in a folder."""
    warehouse = _create_warehouse(args)
    writer = STREAMS[args.job](
        stream_feed(warehouse.spark, args.inbox, args.files_per_batch), warehouse
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def cluster(args: argparse.Namespace) -> None:
    """Learn customer groups from the customer table, and store them with their model."""
    warehouse = _create_warehouse(args)
    training.cluster_customers(warehouse.read(CUSTOMERS), warehouse, args.clusters)


def predict(args: argparse.Namespace) -> None:
    """Learn a model from silver, and store its predictions."""
    warehouse = _create_warehouse(args)
    PREDICTIONS[args.model](warehouse.read(SILVER), warehouse, args.cutoff)


def score(args: argparse.Namespace) -> None:
    """Score all current customers with the stored boundaries and models."""
    warehouse = _create_warehouse(args)
    if args.learn:
        training.learn_customer_models(warehouse.read(SILVER), warehouse)
    scoring.score_customers(warehouse)


def sql(args: argparse.Namespace) -> None:
    """Answer a SQL query over the stored tables."""
    _write_or_show(run_sql_query(_create_warehouse(args), args.text), args)


def report(args: argparse.Namespace) -> None:
    """Run a report or an analysis on the stored tables."""
    _write_or_show(
        cast_decimals_to_double(REPORTS[args.name](_create_warehouse(args))), args
    )


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    run = QUERIES[args.name]
    options = {"target": args.warehouse} if args.warehouse else {}
    if options and "target" not in inspect.signature(run).parameters:
        raise SystemExit(f"{args.name} stores no tables")
    _write_or_show(run(start_session(), args.data_dir, **options), args)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries. Those with a star are also reports."""
    for name, function in QUERIES.items():
        print(
            f"{'*' if name in REPORTS else ' '} {name:32}{function.__doc__.splitlines()[0]}"
        )


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(start_session(), args.warehouse, args.database)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    stored.add_argument("--database", help="catalog database in which to register them")

    loads = argparse.ArgumentParser(add_help=False)
    loads.add_argument("source", help="file or folder of raw invoice lines")
    loads.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    loads.add_argument(
        "--extra-fields",
        default="",
        help="further columns to carry, such as 'order_channel string'",
    )

    shows = argparse.ArgumentParser(add_help=False)
    shows.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of showing it",
    )
    shows.add_argument("--rows", type=int, default=30, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], None], *shared
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=shared
        )
        subparser.set_defaults(run=run)
        return subparser

    refreshing = command(refresh, stored, loads)
    refreshing.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run on the same input finished",
    )
    refreshing.add_argument(
        "--conventional-scores",
        action=argparse.BooleanOptionalAction,
        help="make 5 the best score on all measures; the warehouse remembers the choice",
    )
    command(ingest, stored).add_argument("exports", help="folder of CSV files")
    command(merge, stored, loads)
    command(erase, stored).add_argument(
        "--retention-days", type=int, default=maintenance.RETENTION_DAYS
    )
    compacting = command(compact, stored)
    compacting.add_argument("tables", nargs="*")
    compacting.add_argument(
        "--target-mb", type=int, default=maintenance.TARGET_FILE_BYTES // 2**20
    )
    command(backfill, stored).add_argument("month", type=_month, help="such as 2025-05")
    streaming = command(stream, stored)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "inbox", help="folder in which Parquet files of messages arrive"
    )
    streaming.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in steps of this many files",
    )
    command(cluster, stored).add_argument("--clusters", type=int, default=5)
    predicting = command(predict, stored)
    predicting.add_argument("model", choices=PREDICTIONS)
    predicting.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="last day to learn from; else the latest period is held back",
    )
    command(score, stored).add_argument(
        "--learn", action="store_true", help="learn and store the models first"
    )
    command(sql, stored, shows).add_argument(
        "text", help="such as 'SELECT count(*) FROM silver_transactions'"
    )
    command(report, stored, shows).add_argument("name", choices=REPORTS, metavar="name")
    querying = command(query, shows)
    querying.add_argument("name", choices=QUERIES, metavar="name")
    querying.add_argument(
        "data_dir", help="folder with invoice_lines.parquet and the other input tables"
    )
    querying.add_argument(
        "--warehouse", help="folder in which to keep the tables that the query stores"
    )
    command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.run(args)
