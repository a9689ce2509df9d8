"""Skew-resistant first-row and top-N selection that never shuffles a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

_SALT_BUCKETS = 1024


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles
    only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based ``position`` and the ``group_size``.

    Groups are salted with a hash of ``spread_by``. Only each salt bucket's top rows and row count reach
    the final ranking, so the input is scanned once and no task processes a whole group.
    """

    def select_top_rows(
        candidates: DataFrame, partition_cols: Sequence[str], size_agg: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return candidates.withColumns(
            {
                "position": F.row_number().over(rank_window),
                "group_size": size_agg.over(full_window),
            }
        ).filter(col("position") <= limit)

    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_SALT_BUCKETS)))
    top_per_bucket = select_top_rows(salted, [*group_cols, "_salt"], count("*"))
    bucket_size = when(col("position") == 1, col("group_size"))
    return select_top_rows(top_per_bucket, group_cols, F.sum(bucket_size)).drop("_salt")
