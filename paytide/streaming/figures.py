"""Streaming jobs that update published figures: workbook ingestion, revisions and system shares.

Each micro-batch updates only the markets or months it contains. Results depend only on the data
received, not on arrival order or batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from paytide.functions.file_names import MONTHLY
from paytide.jobs.cleaning import UNREADABLE_FILES, unreadable_files
from paytide.jobs.revisions import REJECTED_REVISIONS
from paytide.operators import monthly_sheets, revisions
from paytide.operators.series import (
    FIGURE_COLUMNS,
    MARKET_KEY,
    MONTH_KEY,
    descending_rank,
    series_metrics,
)
from paytide.operators.shares import SHARE_COLUMNS, is_share_eligible, market_share
from paytide.session import cached, run_concurrently
from paytide.sources.landing import is_packed, pack_new_reports, filter_report_files
from paytide.sources.store import Transaction, Snapshot, Store, publish_keyed
from paytide.sources.workbooks import parse_workbook_cells
from paytide.streaming.arrivals import stream_feed
from paytide.streaming.runner import start_stream

LIVE_MASTER = "live_monthly_master"
LIVE_FIGURES = "live_monthly_figures"
LIVE_PANEL = "live_system_panel"
REJECTED_SHEET_ROWS = "rejected_sheet_rows"
REJECTED_SYSTEM_ROWS = "rejected_system_rows"


def ingest_workbooks(
    files: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the monthly master table from a stream of files; read it with ``read_live_master``.

    A late-arriving file that sorts before an ingested one overrides it for the months they share, and
    growth is recomputed for later months.
    """

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        with cached(batch) as grid, cached(
            monthly_sheets.validate_monthly_rows(grid)
        ) as validated:
            run_concurrently(
                txn.spark,
                [
                    partial(
                        txn.merge,
                        LIVE_MASTER,
                        monthly_sheets.filter_valid_rows(validated),
                        MARKET_KEY,
                        _first_reports_with_growth,
                    ),
                    partial(
                        txn.append,
                        REJECTED_SHEET_ROWS,
                        validated.dropna(subset="reject_reason"),
                    ),
                    partial(txn.append, UNREADABLE_FILES, unreadable_files(grid)),
                ],
            )

    return start_stream(
        parse_workbook_cells(filter_report_files(files, MONTHLY)),
        location,
        apply_batch,
        interval,
    )


def ingest_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    interval: str | None = None,
    market_level: int | None = None,
    poll_seconds: int = 60,
) -> None:
    """Run ``ingest_workbooks`` on a landing folder until it catches up or, if ``interval`` is set, until stopped.

    Spark's file source skips empty and hidden files, so raw files are first packed into a Parquet inbox
    under ``location``. The landing folder is polled for new files every ``poll_seconds``.
    """
    if is_packed(landing_dir):
        ingest_workbooks(
            stream_feed(spark, landing_dir, "workbook_files"), location, interval
        ).awaitTermination()
        return
    inbox_path = f"{location}/inbox.parquet"
    pack_new_reports(spark, landing_dir, inbox_path, MONTHLY, market_level)
    query = ingest_workbooks(
        stream_feed(spark, inbox_path, "workbook_files"), location, interval
    )
    while not query.awaitTermination(poll_seconds):
        pack_new_reports(spark, landing_dir, inbox_path, MONTHLY, market_level)


def read_live_master(store: Snapshot) -> DataFrame:
    """Read the master table with its source file paths. Figures are stored unrounded so growth can be recomputed."""
    master = monthly_sheets.round_figures(store.read(LIVE_MASTER))
    return master.select(
        *MONTH_KEY, "file_path", *master.drop(*MONTH_KEY, "file_path", "row_no").columns
    )


def upsert_revisions(
    messages: DataFrame,
    initial_figures: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of revisions into the stored figures; read them with ``read_live_figures``.

    ``initial_figures`` seeds the table on the first run only. Spark's state store keeps the latest
    message for each month, so an older message that arrives out of order has no effect.
    """
    if LIVE_FIGURES not in Store(messages.sparkSession, location):
        baseline = revisions.to_baseline_records(
            initial_figures.select(*MONTH_KEY, *FIGURE_COLUMNS)
        )
        publish_keyed(location, LIVE_FIGURES, baseline, MONTH_KEY)

    # Group messages with a null month by revision ID, so that each one reaches the quarantine table.
    undated_id = when(isnull("report_month"), col("revision_id"))
    latest = F.max(
        struct("received_at", "revision_id", "is_withdrawn", *FIGURE_COLUMNS)
    ).alias("latest")
    latest_revisions = (
        messages.withColumn("undated_id", undated_id)
        .groupBy(*MONTH_KEY, "undated_id")
        .agg(latest)
    )

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        # Spark 4.1 fails to cache a micro-batch with a known sort order; ``inline`` hides the ordering from the planner.
        with cached(batch.select(*MONTH_KEY, inline(array("latest")))) as updates:
            run_concurrently(
                txn.spark,
                [
                    partial(
                        txn.upsert,
                        LIVE_FIGURES,
                        updates.dropna(subset="report_month"),
                        MONTH_KEY,
                    ),
                    partial(
                        txn.upsert,
                        REJECTED_REVISIONS,
                        revisions.undated_revisions(updates),
                        ["revision_id"],
                    ),
                ],
            )

    return start_stream(
        latest_revisions, location, apply_batch, interval, output_mode="update"
    )


def read_live_figures(store: Snapshot) -> DataFrame:
    """Read the months that have not been withdrawn, each with its source revision."""
    return revisions.filter_active_months(store.read(LIVE_FIGURES))


def track_system_shares(
    figures: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_system_panel``, recomputing a month's shares and ranks when a system reports late."""

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        reject_reason = when(isnull("report_month"), "no_month").otherwise(
            "unknown_system"
        )
        rejected = batch.filter(~is_share_eligible()).withColumn(
            "reject_reason", reject_reason
        )
        run_concurrently(
            txn.spark,
            [
                partial(
                    txn.merge,
                    LIVE_PANEL,
                    batch.filter(is_share_eligible()),
                    MONTH_KEY,
                    _add_shares_and_ranks,
                ),
                partial(txn.append, REJECTED_SYSTEM_ROWS, rejected),
            ],
        )

    return start_stream(figures, location, apply_batch, interval)


def _first_reports_with_growth(reports: DataFrame) -> DataFrame:
    return series_metrics(monthly_sheets.deduplicate_monthly_reports(reports))


def _add_shares_and_ranks(figures: DataFrame) -> DataFrame:
    return market_share(figures).select(
        *figures.columns,
        *SHARE_COLUMNS,
        descending_rank("volume_mn", MONTH_KEY).alias("volume_rank"),
        count("*")
        .over(Window.partitionBy(*MONTH_KEY))
        .cast("int")
        .alias("systems_reported"),
    )
