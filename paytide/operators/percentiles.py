"""Exact percentiles for arbitrarily large groups.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module instead uses
a histogram to locate the narrow bucket containing each target rank, subdivides the buckets while
any is still too large, and sorts only the remaining values.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from paytide.session import stage

MAX_SORTED_ROWS = 1_000_000

# An initial bucket spans 1/32768 of 1 + |value|, and a refined bucket spans 1/32768 of its parent.
_RESOLUTION = 2**15


def exact_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group, with a percentile column for each named fraction ``p``.

    The percentile is the value at position ``p * (n - 1)`` of the group's sorted values, linearly
    interpolated. Values must be finite or null, and ``weight`` names an optional frequency column.
    ``df`` is scanned at least twice, so stage it if it is expensive to compute.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    candidates = df.dropna(subset=column).select(
        struct(lit(0).alias("_any"), *by).alias("group"),
        col(column).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).alias("rows"),
        lit(0).alias("before"),
        lit(None).cast("bigint").alias("total"),
    )
    scaled_value = signum(value) * log1p(F.abs(value))
    while True:
        bucketed = candidates.withColumn("bucket", floor(scaled_value * _RESOLUTION))
        target_buckets = stage(_find_target_buckets(bucketed, fractions.values()))
        target_rows = bucketed.drop("total", "low", "high").join(
            target_buckets.drop("rows"), ["group", "before", "bucket"]
        )
        candidates = target_rows.select(
            "group", value, "rows", col("start").alias("before"), "total", low, high
        )
        if target_buckets.filter((col("rows") > max_sorted) & (low < high)).isEmpty():
            break
        scaled_value = coalesce(try_divide(value - low, high - low), lit(0))

    bounding_values = _find_target_buckets(
        candidates.withColumn("bucket", value), fractions.values()
    )
    grouped = bounding_values.groupBy(*(col("group")[name].alias(name) for name in by))
    return grouped.agg(
        *(_interpolate(fraction).alias(name) for name, fraction in fractions.items())
    )


def _find_target_buckets(df: DataFrame, fractions: Iterable[float]) -> DataFrame:
    """Return the buckets containing the floor or ceiling of a target position, each with its first rank as ``start``.

    ``before`` is the first rank of the parent bucket, and ``total`` is the size of the group.
    """
    parent_window = Window.partitionBy("group", "before").orderBy("bucket")
    cumulative_window = parent_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_ranks = array(
        *(
            round_fn(_position(fraction))
            for fraction in fractions
            for round_fn in (floor, ceil)
        )
    )
    return (
        df.groupBy("group", "before", "total", "bucket")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "start": col("before")
                + F.sum("rows").over(cumulative_window)
                - col("rows"),
                "total": coalesce("total", F.sum("rows").over(full_window)),
            }
        )
        .filter(exists(target_ranks, _contains_rank))
    )


def _position(fraction: float) -> Column:
    return (col("total") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    return (rank - col("start")).between(0, col("rows") - 1)


def _interpolate(fraction: float) -> Column:
    position = _position(fraction)
    lower, upper = (
        F.max(when(_contains_rank(round_fn(position)), col("low")))
        for round_fn in (floor, ceil)
    )
    upper_weight = F.max(position - floor(position))
    # Interpolate from the nearer bound so that floating-point error cannot push the result out of range.
    return when(upper_weight < 0.5, lower + (upper - lower) * upper_weight).otherwise(
        upper - (upper - lower) * (1 - upper_weight)
    )
