"""Mix sources according to target weights that change over the course of training.

Training runs from position 0 to 1. A source's *schedule* lists its weight at evenly spaced
positions, with linear interpolation between them. The schedule's integral is the source's overall
weight and determines its word target; the integral up to a position gives the share of the target
to be consumed by then. Each source's documents are read in the same seeded order every epoch, and
a document is placed at the position where the cumulative word demand reaches its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from paytide.llm.staging import settle, unique_column_name, with_exclusive_prefix_sum
from paytide.llm.text import WordBatch, map_text_chunks

# Overall weights of 1, 2 and 3. The lowest-weight sources decay to zero as the highest-weight ones ramp up.
DEFAULT_SCHEDULES = ((1.5, 1.25, 0.0), (2.0, 2.0, 2.0), (2.5, 2.75, 4.0))

Schedules = DataFrame | Sequence[Sequence[float]]


def plan_mix(
    documents: DataFrame,
    schedules: Schedules = DEFAULT_SCHEDULES,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document (``doc_id``, ``source``, ``text``) appears in training.

    ``schedules`` is either a DataFrame with one row of ``source`` and ``schedule`` per source, or a list
    of schedules assigned round-robin to the sources in code point order, nulls last. The mix has as
    many words as the corpus. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. A source's sampled word count is within
    half a document of its target.

    Returns ``doc_id``, ``size`` (words split on ASCII whitespace), ``source_size``, ``target``,
    ``taken`` (words sampled, including repeats), ``source``, ``positions`` (one per occurrence) and
    ``draw`` (the sampling sort key). The plan does not depend on row order or partitioning.

    Every row is planned, including rows with null or duplicate ids. Null is treated as a separate
    source. Texts without words and sources without a schedule are never sampled. Empty input gives
    an empty result.
    """
    key_cols = ["doc_id", "source", _sampling_hash(seed).alias("draw")]
    sizes = settle(
        map_text_chunks(
            documents,
            lambda texts: {"size": WordBatch(texts).counts},
            "size long",
            key_cols,
        )
    )
    doc_offsets = settle(
        with_exclusive_prefix_sum(
            sizes, "before", col("size"), ["source", "draw", "doc_id"]
        )
    )
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    targets = _with_word_targets(
        settle(_with_schedules(sources, schedules)), max_epochs
    )

    midpoint = col("before") - col("source_start") + col("size") / 2
    epochs = sequence(lit(0), lit(max_epochs - 1))
    word_offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + midpoint
    )
    sampled_offsets = F.filter(
        word_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: _invert_schedule_integral(
            offset / col("target") * col("weight")
        ),
    )
    plan = _join_by_source(doc_offsets, targets).withColumn("positions", positions)
    sampled_words = col("size") * size("positions")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "positions",
        "draw",
    )


def mix_sources(
    documents: DataFrame,
    schedules: Schedules = DEFAULT_SCHEDULES,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it, range-sorted by training position.

    The schema matches ``documents``. Rows with the same id, source and text are all represented by one of them.
    """
    key_col = unique_column_name(documents, "key")
    sort_col = unique_column_name(documents, "place")
    plan = plan_mix(documents, schedules, max_epochs, seed).withColumn(
        "position", explode("positions")
    )
    occurrences = settle(
        plan.select(
            concat_ws(" ", "draw", "doc_id").alias(key_col),
            struct("position", "draw").alias(sort_col),
        )
    )
    # A single plain key column lets the deduplication and the join share one shuffle of the texts.
    deduplicated = documents.withColumn(
        key_col, concat_ws(" ", _sampling_hash(seed), "doc_id")
    ).dropDuplicates([key_col])
    return (
        deduplicated.join(occurrences, key_col)
        .orderBy(col(sort_col)["position"], col(sort_col)["draw"])
        .drop(key_col, sort_col)
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "of_source")
    return df.join(renamed, col("source").eqNullSafe(col("of_source")), "left").drop(
        "of_source"
    )


def _with_schedules(sources: DataFrame, schedules: Schedules) -> DataFrame:
    """Add each source's ``schedule``, its cumulative ``integrals`` at each knot, and its overall ``weight``."""
    if isinstance(schedules, DataFrame):
        scheduled = _join_by_source(
            sources,
            schedules.groupBy("source").agg(F.max("schedule").alias("schedule")),
        )
    else:
        schedule_array = array(
            *(lit([float(weight) for weight in schedule]) for schedule in schedules)
        )
        numbered = with_exclusive_prefix_sum(
            sources, "turn", lit(1), [col("source").asc_nulls_last()]
        )
        scheduled = numbered.withColumn(
            "schedule", schedule_array[(col("turn") % len(schedules)).cast("int")]
        ).drop("turn")

    clamped = transform(
        col("schedule").cast("array<double>"), lambda weight: greatest(weight, lit(0.0))
    )
    constant = array_repeat(coalesce(get(clamped, 0), lit(0.0)), 2)
    scheduled = scheduled.withColumn(
        "schedule", when(size(clamped) > 1, clamped).otherwise(constant)
    )
    knots = col("schedule")

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(knots, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (knots[0] + weight) / 2) / (size(knots) - 1)

    integrated = scheduled.withColumn("integrals", transform(knots, integrate_to_knot))
    return integrated.withColumn("weight", array_max("integrals"))


def _with_word_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Allocate all words by weight, raising the words per unit weight until no more sources reach their cap."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (cap <= words_per_weight * weight) & (weight > 0)
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(col("source_size") - when(is_capped, cap).otherwise(0)),
            # Decimal sums are order-independent, so reruns give identical results.
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = remaining_words / float(uncapped_weight)
        prev_n_capped = n_capped


def _invert_schedule_integral(area: Column) -> Column:
    """Return the position where the row's schedule integral reaches ``area``, solving a quadratic in that segment."""
    knots = col("schedule")
    integrals = col("integrals")
    n_segments = size(knots) - 1
    segment = size(
        F.filter(
            F.slice(integrals, 2, n_segments - 1), lambda integral: integral < area
        )
    )
    remaining_area = (area - integrals[segment]) * n_segments
    start_weight = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    end_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment
        + coalesce(try_divide(2 * remaining_area, start_weight + end_weight), lit(0.0))
    ) / n_segments
