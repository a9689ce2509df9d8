"""Detect anomalies in monthly series with one isolation forest per market, and publish the results."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from paytide.functions.labels import is_anomaly
from paytide.jobs.warehouse import read_series
from paytide.operators import reports
from paytide.operators.anomalies import (
    CONTAMINATION,
    anomaly_features,
    detect_anomalies,
)
from paytide.operators.forest import ForestSettings
from paytide.operators.star import with_row_ids
from paytide.session import run_concurrently
from paytide.sources.store import Store, publish

logger = logging.getLogger(__name__)

SCORED_MONTHS = "scored_months"
SCORED_MONTHS_CSV = "scored_months_csv"
ANOMALY_RESULTS = "anomaly_results"

_RESULT_COLUMNS = (
    "market_id",
    "report_month",
    "month_name",
    "calendar_year",
    "financial_year",
    "volume_mn",
    "volume_mom_pct",
    "value_mom_pct",
    "z_score",
    "anomaly_flag",
    "anomaly_raw",
)


def detect_in_warehouse(spark: SparkSession, location: str, output: str) -> Store:
    """Run ``detect_series_anomalies`` on the warehouse's monthly fact table."""
    return detect_series_anomalies(read_series(Store(spark, location)), output)


def detect_series_anomalies(
    series_df: DataFrame,
    output: str,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = ForestSettings(),
) -> Store:
    """Score each market's months, and publish the full table, a CSV copy and ``anomaly_results``.

    The isolation forests run only once; the other two outputs are derived from the stored table.
    """
    store = Store(series_df.sparkSession, output)
    with store.revise() as txn:
        detections_df = detect_anomalies(
            anomaly_features(series_df), contamination=contamination, settings=settings
        )
        counts = txn.replace(
            SCORED_MONTHS,
            detections_df,
            measures=[count_if(is_anomaly()).alias("flagged")],
        )
        txn.notes[SCORED_MONTHS] = counts
        scored_df = txn.read(SCORED_MONTHS)
        run_concurrently(
            store.spark,
            [
                partial(
                    txn.replace,
                    ANOMALY_RESULTS,
                    with_row_ids(scored_df.select(*_RESULT_COLUMNS)),
                ),
                partial(txn.replace, SCORED_MONTHS_CSV, scored_df, "csv"),
            ],
        )
    logger.info("Flagged %d of %d scored months.", counts["flagged"], counts["rows"])
    return store


def publish_anomaly_reports(
    spark: SparkSession,
    detection_dir: str,
    output: str,
    events: DataFrame | None = None,
) -> Store:
    """Publish the risk team's anomaly report, the summary and the chart data for a detection run as CSV."""
    scored_df = Store(spark, detection_dir).read(SCORED_MONTHS)
    events_df = reports.default_events(spark) if events is None else events
    tables = {
        "anomaly_report": reports.anomaly_report(scored_df, events_df).orderBy(
            "market_id", "report_month"
        ),
        "anomaly_summary": reports.anomaly_summary(scored_df),
        "anomaly_chart_series": reports.anomaly_chart_series(scored_df),
    }
    return publish(output, tables, "csv")
