"""Apply revisions (updates, inserts and withdrawals) to monthly figures.

A stored series records the source revision of each month and keeps withdrawn months as tombstones
with ``is_withdrawn`` set. An out-of-order revision therefore cannot overwrite a newer one or
restore a withdrawn month, and applying a revision is idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from paytide.functions.choices import all_of, first_match
from paytide.operators.picking import keep_first
from paytide.operators.series import (
    FIGURE_COLUMNS,
    GROWTH_COLUMNS,
    METRIC_COLUMNS,
    MONTH_KEY,
    series_metrics,
)
from paytide.session import stage

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
RECOMPUTED = "recomputed"
NOTED = "noted"

# Skew threshold: the history of a market-month with more revisions than this is split across tasks.
MAX_MESSAGES_PER_TASK = 100_000

_ARRIVAL_ORDER = ("received_at", "revision_id")
_STATE_COLUMNS = ("is_withdrawn", *FIGURE_COLUMNS)


def to_baseline_records(figures: DataFrame) -> DataFrame:
    """Convert original figures to stored-series records that sort before any revision."""
    return figures.withColumns(
        {
            "revision_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
            "is_withdrawn": lit(False),
        }
    )


def filter_active_months(stored: DataFrame) -> DataFrame:
    """Return the months of a stored series that are not withdrawn."""
    return stored.filter(~col("is_withdrawn")).drop("is_withdrawn")


def undated_revisions(revisions: DataFrame) -> DataFrame:
    """Return distinct revisions with a null ``report_month``, tagged with a ``reject_reason``."""
    return (
        revisions.filter(isnull("report_month"))
        .distinct()
        .withColumn("reject_reason", lit("no_month"))
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the last revision received for each market-month, breaking ties by highest id."""
    return keep_first(
        _dated_revisions(revisions), MONTH_KEY, [desc(name) for name in _ARRIVAL_ORDER]
    )


def earliest_reports(revisions: DataFrame) -> DataFrame:
    """Return the earliest non-withdrawal revision for each market-month."""
    return keep_first(
        _dated_revisions(revisions).filter(~col("is_withdrawn")),
        MONTH_KEY,
        _ARRIVAL_ORDER,
    )


def compute_series_changes(
    stored: DataFrame, revisions: DataFrame, overwrite: bool = True
) -> DataFrame:
    """Merge one revision per market-month into a stored series and return changed rows with ``change_kind``.

    An applied revision is ``inserted``, ``updated``, ``deleted``, or ``noted`` when it withdraws a month
    that was not active. Months whose growth changes because another month changed are ``recomputed``.
    If ``overwrite`` is false, revisions to stored months are ignored. ``stored`` only needs to contain
    the markets present in ``revisions``.
    """
    old = col("old")
    new = col("new")
    should_apply = col("applies")
    old_growth_names = {name: f"old_{name}" for name in GROWTH_COLUMNS}
    merged = (
        _align_stored_and_incoming(stored, revisions)
        .withColumnsRenamed(old_growth_names)
        .withColumn(
            "applies", old.isNull() | (lit(overwrite) & new.isNotNull() & (new > old))
        )
        .withColumns(
            {
                "stood": coalesce(~old.is_withdrawn, lit(False)),
                "now": when(should_apply, new).otherwise(old),
            }
        )
        .select(*MONTH_KEY, "now.*", should_apply, "stood", *old_growth_names.values())
    )
    # Partition by is_withdrawn as well, so that growth for active months skips withdrawn ones.
    series = series_metrics(merged, keys=["market_id", "is_withdrawn"])
    is_withdrawn = col("is_withdrawn")
    was_active = col("stood")
    change_kind = first_match(
        [
            (should_apply & is_withdrawn, when(was_active, DELETED).otherwise(NOTED)),
            (should_apply, when(was_active, UPDATED).otherwise(INSERTED)),
            (
                ~all_of(
                    col(name).eqNullSafe(col(old_name))
                    for name, old_name in old_growth_names.items()
                ),
                RECOMPUTED,
            ),
        ]
    )
    return series.select(*stored.columns, change_kind.alias("change_kind")).dropna(
        subset="change_kind"
    )


def revision_history(
    figures: DataFrame, revisions: DataFrame, max_per_task: int = MAX_MESSAGES_PER_TASK
) -> DataFrame:
    """Build the SCD Type 2 history of each month's figures, with ``valid_from`` and ``valid_to``.

    No-op revisions do not create a version. Most months have few revisions and are versioned with a
    single window; skewed months with more than ``max_per_task`` are range-partitioned by time instead.
    """
    states = to_baseline_records(figures).unionByName(
        _dated_revisions(revisions).distinct()
    )
    skewed_keys = (
        _dated_revisions(revisions)
        .groupBy(*MONTH_KEY)
        .count()
        .filter(col("count") > max_per_task)
    )
    skewed_row_count = skewed_keys.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return _select_history_columns(_versions(states, MONTH_KEY))
    skewed_keys = stage(skewed_keys.select(*MONTH_KEY))
    regular_versions = _versions(
        states.join(skewed_keys, MONTH_KEY, "left_anti"), MONTH_KEY
    )
    skewed_versions = _build_versions_by_range(
        states.join(skewed_keys, MONTH_KEY, "left_semi"),
        skewed_row_count // max_per_task + 1,
    )
    return _select_history_columns(regular_versions).union(
        _select_history_columns(skewed_versions)
    )


def figures_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the series and its growth, for reproducing a past report.

    ``as_of`` is a timezone-naive datetime.
    """
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_expired = isnotnull("valid_to") & (col("valid_to") <= as_of_ts)
    series = series_metrics(
        filter_active_months(history.filter(has_started & ~has_expired))
    )
    return series.select(
        *MONTH_KEY,
        *FIGURE_COLUMNS,
        *METRIC_COLUMNS,
        "financial_year",
        "version_no",
        "revision_id",
        "valid_from",
    )


def _dated_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with a ``report_month``. Figures on withdrawals are meaningless and are set to null."""
    figure_cols = (
        when(~col("is_withdrawn"), col(name)).alias(name) for name in FIGURE_COLUMNS
    )
    dated = revisions.filter(isnotnull("report_month"))
    return dated.select(
        *MONTH_KEY, *figure_cols, "revision_id", "received_at", "is_withdrawn"
    )


def _align_stored_and_incoming(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per market-month with its ``old`` state and growth and its ``new`` revision.

    Either side may be null. A full outer join would need an extra shuffle by month, whereas a window
    shares its shuffle with the downstream growth calculation.
    """
    version = struct(*_ARRIVAL_ORDER, *_STATE_COLUMNS)
    combined = stored.select(
        *MONTH_KEY, version.alias("old"), *GROWTH_COLUMNS
    ).unionByName(
        revisions.select(*MONTH_KEY, version.alias("new")), allowMissingColumns=True
    )
    month = col("report_month")
    stored_first_window = Window.partitionBy("market_id").orderBy(month, isnull("old"))
    matching_revision = when(
        lead(month).over(stored_first_window) == month,
        lead("new").over(stored_first_window),
    )
    return combined.withColumns(
        {
            "new": coalesce("new", matching_revision),
            "month_before": lag(month).over(stored_first_window),
        }
    ).filter(~month.eqNullSafe(col("month_before")))


def _state_struct() -> Column:
    return struct(*_STATE_COLUMNS)


def _versions(states: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    arrival_window = Window.partitionBy(*partition_keys).orderBy(*_ARRIVAL_ORDER)
    return (
        states.withColumn(
            "repeats",
            _state_struct().eqNullSafe(lag(_state_struct()).over(arrival_window)),
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "version_no": row_number().over(arrival_window),
                "valid_to": lead("received_at").over(arrival_window),
            }
        )
    )


def _build_versions_by_range(states: DataFrame, num_partitions: int) -> DataFrame:
    """Version each range partition independently, then merge them using per-partition summaries.

    Range boundaries are sampled, so the partitioned rows are materialized before being read twice.
    """
    partition_keys = [*MONTH_KEY, "slice"]
    partitioned = states.repartitionByRange(num_partitions, *MONTH_KEY, *_ARRIVAL_ORDER)
    local_versions = stage(
        _versions(
            stage(partitioned.withColumn("slice", spark_partition_id())), partition_keys
        )
    )

    partition_window = Window.partitionBy(*MONTH_KEY).orderBy("slice")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*MONTH_KEY)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A partition's first version is a duplicate if it repeats the previous partition's last state.
    duplicate_count = col("carried")
    first_change_at = when(duplicate_count == 1, col("second_at")).otherwise(
        col("first_at")
    )
    partition_summaries = (
        local_versions.groupBy(*partition_keys)
        .agg(
            count("*").alias("versions"),
            min_by(_state_struct(), "version_no").alias("opening"),
            max_by(_state_struct(), "version_no").alias("closing"),
            F.max(when(col("version_no") == 1, col("received_at"))).alias("first_at"),
            F.max(when(col("version_no") == 2, col("received_at"))).alias("second_at"),
        )
        .withColumn(
            "carried",
            col("opening")
            .eqNullSafe(lag("closing").over(partition_window))
            .cast("int"),
        )
        .select(
            *partition_keys,
            duplicate_count,
            coalesce(
                F.sum(col("versions") - duplicate_count).over(preceding_window), lit(0)
            ).alias("before"),
            F.min(first_change_at).over(following_window).alias("next_change"),
        )
    )
    return (
        local_versions.join(partition_summaries, partition_keys)
        .filter(col("version_no") > duplicate_count)
        .withColumns(
            {
                "version_no": (
                    col("before") + col("version_no") - duplicate_count
                ).cast("int"),
                "valid_to": coalesce("valid_to", "next_change"),
            }
        )
    )


def _select_history_columns(versions: DataFrame) -> DataFrame:
    valid_from = col("received_at").alias("valid_from")
    return versions.select(
        *MONTH_KEY, "version_no", "revision_id", *_STATE_COLUMNS, valid_from, "valid_to"
    )
