"""Incremental updates to a stored monthly series.

Only the markets present in a batch are recomputed, and only changed partitions are rewritten.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from paytide.operators import revisions
from paytide.operators.series import MONTH_KEY, series_metrics
from paytide.session import run_concurrently
from paytide.sources.store import Snapshot, Store, publish, publish_keyed

logger = logging.getLogger(__name__)

SERIES = "monthly_series"
LATEST_CHANGES = "latest_changes"
REJECTED_REVISIONS = "rejected_revisions"
HISTORY = "revision_history"

_REPORTED_CHANGE_TYPES = (
    revisions.INSERTED,
    revisions.UPDATED,
    revisions.DELETED,
    revisions.RECOMPUTED,
)


def create_series(monthly_figures: DataFrame, location: str) -> Store:
    """Write the baseline figures and their derived metrics, overwriting any existing series."""
    return publish_keyed(
        location,
        SERIES,
        revisions.to_baseline_records(series_metrics(monthly_figures)),
        MONTH_KEY,
    )


def read_active_series(store: Snapshot) -> DataFrame:
    """Read the current series, excluding soft-deleted months."""
    return revisions.filter_active_months(store.read(SERIES))


def apply_revisions(messages: DataFrame, location: str) -> Store:
    """Apply inserts, updates and deletes, using the latest message for each market and month."""
    return _merge_revisions(
        messages, revisions.latest_revisions(messages), location, replace=True
    )


def append_new_months(messages: DataFrame, location: str) -> Store:
    """Insert new months using the earliest report for each. Existing figures are never overwritten."""
    return _merge_revisions(
        messages, revisions.earliest_reports(messages), location, replace=False
    )


def save_revision_history(
    monthly_figures: DataFrame, messages: DataFrame, location: str
) -> Store:
    """Publish the full version history of each month."""
    return publish(
        location, {HISTORY: revisions.revision_history(monthly_figures, messages)}
    )


def _merge_revisions(
    messages: DataFrame, deduplicated_df: DataFrame, location: str, replace: bool
) -> Store:
    """Atomically publish the updated series and ``latest_changes``, the rows written by this batch."""
    store = Store(messages.sparkSession, location)
    existing_df = store.read(SERIES, matching=messages.select("market_id").distinct())
    changes_df = revisions.compute_series_changes(existing_df, deduplicated_df, replace)
    change_counts = [
        count_if(col("change_kind") == kind).alias(kind)
        for kind in _REPORTED_CHANGE_TYPES
    ]
    with store.revise() as txn:
        txn.notes[LATEST_CHANGES], _ = run_concurrently(
            store.spark,
            [
                partial(
                    txn.replace, LATEST_CHANGES, changes_df, measures=change_counts
                ),
                partial(
                    txn.upsert,
                    REJECTED_REVISIONS,
                    revisions.undated_revisions(messages),
                    ["revision_id"],
                ),
            ],
        )
        txn.upsert(SERIES, txn.read(LATEST_CHANGES).drop("change_kind"), MONTH_KEY)
    logger.info("%s: %s", SERIES, store.notes[LATEST_CHANGES])
    return store
