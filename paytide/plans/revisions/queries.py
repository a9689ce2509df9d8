"""Queries that apply revision messages to the stored monthly series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import revisions
from paytide.operators import revisions as versions
from paytide.operators.series import FIGURE_COLUMNS, METRIC_COLUMNS, MONTH_KEY
from paytide.session import create_scratch_folder
from paytide.sources.feeds import read_feed

AS_OF = datetime(2026, 6, 15)


def upsert_monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections, new months and withdrawals to the stored series and return it with recomputed growth."""
    store = revisions.apply_revisions(
        _read_revisions(spark, data_dir), _create_stored_series(spark, data_dir)
    )
    return revisions.read_active_series(store).drop("received_at")


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly reported months to the stored series and return the changed rows."""
    store = revisions.append_new_months(
        _read_revisions(spark, data_dir), _create_stored_series(spark, data_dir)
    )
    return store.read(revisions.LATEST_CHANGES).select(
        *MONTH_KEY, "change_kind", *FIGURE_COLUMNS, *METRIC_COLUMNS, "financial_year"
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each month's figures with its validity interval."""
    figures_df = read_feed(spark, data_dir, "monthly_figures")
    revisions_df = _read_revisions(spark, data_dir)
    return revisions.save_revision_history(
        figures_df, revisions_df, create_scratch_folder(spark, "history")
    ).read(revisions.HISTORY)


def figures_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the monthly series and its growth, as known at ``as_of``."""
    history_df = versions.revision_history(
        read_feed(spark, data_dir, "monthly_figures"), _read_revisions(spark, data_dir)
    )
    return versions.figures_as_of(history_df, as_of)


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "monthly_revisions")


def _create_stored_series(spark: SparkSession, data_dir: str) -> str:
    return revisions.create_series(
        read_feed(spark, data_dir, "monthly_figures"),
        create_scratch_folder(spark, "series"),
    ).root
