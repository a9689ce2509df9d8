"""Queries that run each streaming job over a replay of its feed and return its final stored output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytide.session import create_scratch_folder
from paytide.sources.feeds import read_feed
from paytide.sources.store import Store
from paytide.streaming import anomalies, figures, news, payments
from paytide.streaming.arrivals import replay_feed

# The streaming isolation forest is trained on months before this date and scores the rest.
LIVE_FROM = date(2025, 4, 1)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly master table incrementally as workbooks arrive."""
    output_dir = create_scratch_folder(spark, "stream")
    figures.ingest_workbooks(
        replay_feed(spark, data_dir, "workbook_files"), output_dir
    ).awaitTermination()
    return figures.read_live_master(Store(spark, output_dir))


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections, new months and withdrawals to the monthly figures."""
    output_dir = create_scratch_folder(spark, "stream")
    initial_figures_df = read_feed(spark, data_dir, "monthly_figures")
    revisions_stream = replay_feed(spark, data_dir, "monthly_revisions")
    figures.upsert_revisions(
        revisions_stream, initial_figures_df, output_dir
    ).awaitTermination()
    return figures.read_live_figures(Store(spark, output_dir))


def stream_system_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update market shares and ranks as each system's figures arrive independently."""
    output_dir = create_scratch_folder(spark, "stream")
    figures.track_system_shares(
        replay_feed(spark, data_dir, "system_figures"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(figures.LIVE_PANEL)


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed payments into month-to-date count, amount and live banks per market and system."""
    output_dir = create_scratch_folder(spark, "stream")
    payments.roll_up_payments(
        replay_feed(spark, data_dir, "payments"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(payments.LIVE_ROLLUP)


def stream_fraud_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily article counts per outlet and fraud type as listing pages arrive."""
    output_dir = create_scratch_folder(spark, "stream")
    news.follow_fraud_news(
        replay_feed(spark, data_dir, "news_pages"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(news.DAILY_COUNTS)


def stream_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for months whose growth was anomalous relative to their market's history."""
    output_dir = create_scratch_folder(spark, "stream")
    events_df = read_feed(spark, data_dir, "known_events")
    anomalies.start_growth_alerts(
        replay_feed(spark, data_dir, "monthly_figures"), events_df, output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(anomalies.ALERTS)


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly reported months with a fixed isolation forest and threshold fitted on historical data."""
    output_dir = create_scratch_folder(spark, "stream")
    anomalies.ensure_scoring_model(
        read_feed(spark, data_dir, "monthly_figures"), output_dir, LIVE_FROM
    )
    anomalies.score_new_months(
        replay_feed(spark, data_dir, "monthly_figures"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(anomalies.LIVE_SCORES)
