"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from paytide.jobs import (
    cleaning,
    delivery,
    detection,
    imports,
    publishing,
    refresh,
    report_tables,
)
from paytide.jobs.news import extract_fraud_news
from paytide.jobs.warehouse import table_row_counts
from paytide.jobs.wide_tables import export_wide_tables
from paytide.plans.catalog import named_queries
from paytide.session import build_session
from paytide.sources.feeds import scan_parquet
from paytide.sources.formats import FORMATS
from paytide.sources.jdbc import mirror_store
from paytide.sources.landing import is_packed
from paytide.sources.store import Store, publish
from paytide.streaming.arrivals import stream_feed
from paytide.streaming.figures import ingest_landing_folder, track_system_shares
from paytide.streaming.news import follow_fraud_news
from paytide.streaming.payments import roll_up_payments

# Streaming jobs whose only input is their feed, keyed by feed name.
STREAMING_JOBS = {
    "system_figures": track_system_shares,
    "news_pages": follow_fraud_news,
    "payments": roll_up_payments,
}


def clean(
    spark: SparkSession, landing: str, output: str, market_level: int | None = None
) -> None:
    """Build the monthly and payment-system master tables from a landing folder of workbooks."""
    cleaning.clean_workbooks(spark, landing, output, market_level=market_level)


def news(spark: SparkSession, pages: str, output: str) -> None:
    """Extract and tag articles from a Parquet table of listing pages."""
    extract_fraud_news(spark, pages, output)


def pdfs(spark: SparkSession, reports: str, output: str) -> None:
    """Extract tables from a folder of PDF reports."""
    report_tables.detect_pdf_tables(spark, reports, output)


def tables(
    spark: SparkSession, extracted: str, output: str, shape: str = "long"
) -> None:
    """Export the output of pdfs, or an equivalent Parquet table, as long-format cells or one CSV file per table."""
    table_name = report_tables.REPORT_TABLES
    df = (
        scan_parquet(spark, extracted, table_name)
        if is_packed(extracted)
        else Store(spark, extracted).read(table_name)
    )
    export = export_wide_tables if shape == "wide" else report_tables.export_tables
    export(df, output)


def load(
    spark: SparkSession, cleaned: str, warehouse: str, articles: str | None = None
) -> None:
    """Load the warehouse from the output of the clean command and, optionally, the news command."""
    table_row_counts(refresh.load_cleaned(spark, cleaned, articles, warehouse)).show()


def load_csv(
    spark: SparkSession,
    monthly: str,
    systems: str,
    warehouse: str,
    articles: str | None = None,
) -> None:
    """Load the warehouse from master tables that another tool saved as CSV."""
    table_row_counts(
        imports.load_csv_masters(spark, monthly, systems, articles, warehouse)
    ).show()


def analyse(
    spark: SparkSession, warehouse: str, output: str, file_format: str = "parquet"
) -> None:
    """Publish the six standard analyses of the warehouse."""
    publishing.compute_control_totals(
        publishing.publish_analyses(spark, warehouse, output, file_format)
    ).show()


def detect(spark: SparkSession, warehouse: str, output: str) -> None:
    """Flag each market's anomalous months with an isolation forest."""
    detection.detect_in_warehouse(spark, warehouse, output)


def report(
    spark: SparkSession, detected: str, output: str, events: str | None = None
) -> None:
    """Publish the risk team's anomaly report, the summary and the chart data from the output of detect."""
    events_df = scan_parquet(spark, events, "known_events") if events else None
    detection.publish_anomaly_reports(spark, detected, output, events_df)


def full_refresh(spark: SparkSession, landing: str, pages: str, output: str) -> None:
    """Run clean, news, load and detect in order, resuming any interrupted run."""
    refresh.full_refresh(spark, landing, pages, output)
    refresh.refresh_summary(spark, output).show()


def deliver(spark: SparkSession, refreshed: str, folder: str) -> None:
    """Export the results of full-refresh to CSV and JSON files at stable paths."""
    delivery.deliver_outputs(spark, refreshed, folder)
    delivery.delivery_summary(spark, folder).show()


def stream(
    spark: SparkSession,
    feed: str,
    inbox: str,
    output: str,
    interval: str | None = None,
    market_level: int | None = None,
) -> None:
    """Process a feed's available files in an inbox folder; with an interval, keep polling for new ones."""
    if feed == "workbook_files":
        ingest_landing_folder(spark, inbox, output, interval, market_level)
    else:
        STREAMING_JOBS[feed](
            stream_feed(spark, inbox, feed), output, interval
        ).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a named query over a data folder and publish the result, or preview it if no output is given."""
    result_df = named_queries()[name](spark, data_dir)
    if output:
        publish(output, {name: result_df}, file_format)
    else:
        result_df.show()


def describe(spark: SparkSession, folder: str) -> None:
    """Print an output folder's version, current table paths, notes, and superseded data that can be expired."""
    store = Store(spark, folder)
    paths = {name: store.paths(name) for name in store.names()}
    state = {
        "version": store.version,
        "tables": paths,
        "notes": store.notes,
        "superseded": store.superseded(),
    }
    print(json.dumps(state, indent=2))


def mirror(spark: SparkSession, folder: str, jdbc_url: str) -> None:
    """Copy the tables in an output folder to a database over JDBC."""
    mirror_store(Store(spark, folder), jdbc_url)


COMMANDS = (
    clean,
    news,
    pdfs,
    tables,
    load,
    load_csv,
    analyse,
    detect,
    report,
    full_refresh,
    deliver,
    stream,
    query,
    describe,
    mirror,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function. Parameters with a default become options."""
    choices = {
        "name": sorted(named_queries()),
        "file_format": FORMATS,
        "shape": ["long", "wide"],
        "feed": [*STREAMING_JOBS, "workbook_files"],
    }
    parser = argparse.ArgumentParser(
        prog="paytide", description="Payment statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, choices=choices.get(name))
            else:
                flag = "--" + name.replace("_", "-")
                arg_type = int if parameter.annotation == int | None else str
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    choices=choices.get(name),
                    type=arg_type,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paytide").setLevel(logging.INFO)
    args.pop("command")(build_session(), **args)
