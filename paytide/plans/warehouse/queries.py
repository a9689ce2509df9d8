"""Queries that validate the feeds, load the warehouse, and read from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import cleaning, delivery, imports, publishing, refresh, warehouse
from paytide.operators import quality, star
from paytide.session import run_concurrently, create_scratch_folder
from paytide.sources.feeds import (
    feed_path,
    has_feed,
    read_feed,
    read_feed_repartitioned,
)
from paytide.sources.store import Store


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the months present in the monthly or payment-system feed."""
    return star.dim_date(*_read_figures(spark, data_dir))


def fact_upi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the monthly fact table, keyed by date and cast to the warehouse's decimal types."""
    return _load_fact(spark, data_dir, warehouse.MONTHLY_FACT)


def fact_payment_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the payment-system fact table: rows that resolve to both a date key and a system key."""
    return _load_fact(spark, data_dir, warehouse.SYSTEMS_FACT)


def fact_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the news fact table: tagged headlines, with a date key where the month is known."""
    return _load_fact(spark, data_dir, warehouse.NEWS_FACT)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full warehouse and return stored and rejected row counts for each of its five tables."""
    return warehouse.table_row_counts(
        _load_warehouse(spark, data_dir, *warehouse.FACTS)
    )


def load_saved_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from CSV only (both saved masters and the news exports) and return its facts."""
    sheet_rows = read_feed(spark, data_dir, "sheet_rows")
    jobs = (cleaning.save_monthly_master, cleaning.save_systems_master)
    monthly, systems = run_concurrently(
        spark,
        [
            partial(job, sheet_rows, create_scratch_folder(spark, "clean"))
            for job in jobs
        ],
    )
    master_paths = monthly.paths(cleaning.MONTHLY_MASTER_CSV) + systems.paths(
        cleaning.SYSTEMS_MASTER_CSV
    )
    news_path = (
        feed_path(data_dir, "csv_files")
        if has_feed(spark, data_dir, "csv_files")
        else None
    )
    store = imports.load_csv_masters(
        spark, *master_paths, news_path, create_scratch_folder(spark, "warehouse")
    )
    return warehouse.read_unioned_facts(store)


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows of each fact table by reject reason."""
    return warehouse.count_rejected_rows(
        _load_warehouse(spark, data_dir, *warehouse.FACTS)
    )


def star_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse as a denormalized table with one row per market, month and system."""
    return warehouse.read_drill_across(
        _load_warehouse(spark, data_dir, *warehouse.FACTS)
    )


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard warehouse analyses and return their control totals."""
    store = _load_warehouse(
        spark, data_dir, warehouse.MONTHLY_FACT, warehouse.SYSTEMS_FACT
    )
    return publishing.compute_control_totals(
        publishing.publish_analyses(
            spark, store.root, create_scratch_folder(spark, "analyses")
        )
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw workbooks and pages to anomaly results, and summarise its outputs."""
    return refresh.refresh_summary(spark, _build_refreshed_warehouse(spark, data_dir))


def publish_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver a refresh twice and return control totals for the files visible to a reporting tool."""
    warehouse_root = _build_refreshed_warehouse(spark, data_dir)
    delivery_dir = create_scratch_folder(spark, "delivery")
    for _ in range(2):
        delivery.deliver_outputs(spark, warehouse_root, delivery_dir)
    return delivery.delivery_summary(spark, delivery_dir)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each feed that would violate each warehouse constraint."""
    other_feeds = (
        read_feed(spark, data_dir, feed)
        for feed in ("monthly_revisions", "news_articles")
    )
    return quality.check_constraints(*_read_figures(spark, data_dir), *other_feeds)


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's coverage per market: rows, months present and missing, and systems."""
    feeds = ("monthly_figures", "system_figures")
    monthly, systems = (
        quality.coverage_profile(read_feed(spark, data_dir, feed), feed)
        for feed in feeds
    )
    return monthly.union(systems)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the UPI figures in the monthly feed against the payment-system feed."""
    return quality.reconcile_sources(*_read_figures(spark, data_dir))


def unit_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly figures that differ from neighbouring months by a power of ten, and suggest a correction."""
    return quality.unit_slip_suspects(read_feed(spark, data_dir, "monthly_figures"))


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> str:
    root = create_scratch_folder(spark, "refresh")
    refresh.full_refresh(
        spark,
        feed_path(data_dir, "workbook_files"),
        feed_path(data_dir, "news_pages"),
        root,
    )
    return root


def _read_figures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "monthly_figures"), read_feed(
        spark, data_dir, "system_figures"
    )


def _load_warehouse(spark: SparkSession, data_dir: str, *fact_tables: str) -> Store:
    has_news = warehouse.NEWS_FACT in fact_tables and has_feed(
        spark, data_dir, "news_articles"
    )
    articles = (
        read_feed_repartitioned(spark, data_dir, "news_articles") if has_news else None
    )
    return warehouse.load_feeds(
        *_read_figures(spark, data_dir),
        articles,
        create_scratch_folder(spark, "warehouse"),
        fact_tables
    )


def _load_fact(spark: SparkSession, data_dir: str, fact_table: str) -> DataFrame:
    return (
        _load_warehouse(spark, data_dir, fact_table)
        .read(fact_table)
        .drop("id", "created_at")
    )
