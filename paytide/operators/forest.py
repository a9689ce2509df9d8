"""Isolation forests on Spark.

Use ``fit_forests`` and ``forest_scorer`` for a few large groups: the model is a table of nodes, each
tree is trained on its own sample of the group, and rows are scored within their partitions.
Use ``score_each_series`` for many small groups: each forest is trained and applied within one task.

Scores range from -1 to 0, and lower is more anomalous. All randomness derives from the seed and the
row keys, so results do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from paytide.operators import trees
from paytide.operators.batched import apply_to_series, schema_with_doubles, with_doubles
from paytide.operators.series import Keys
from paytide.operators.zscores import MARGIN
from paytide.session import stage

# Models with up to this many nodes (about 50 MB) are broadcast; larger ones are cogrouped with the rows.
MAX_BROADCAST_NODES = 1_000_000
ROWS_PER_SCORING_TASK = 500_000

_NODE_COLUMNS = "tree_no int, node_no int, depth int, row_count int, feature string, split_value double"
_SCORE_COLUMNS = ("mean_path_length", "score")
# Number of (row, tree) pairs processed per block, small enough to fit in the CPU cache.
_PAIRS_PER_BLOCK = 2**15


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: number of trees, maximum sample size per tree, and random seed."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42


def fit_forests(
    rows: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str],
    by: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train one forest per non-null ``by`` group, and return one row per tree node.

    The root is node 1, node ``k`` has children ``2k`` and ``2k + 1``, and leaves have a null
    feature. Rows with a duplicate ``row_key`` count once, and single-row groups are skipped.
    """
    draws = trees.make_random_draws(
        settings.trees, settings.sample_size, len(features), settings.seed
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        tree_draws = trees.Draws(
            draws.feature_order[:, [tree_no]], draws.cut[[tree_no]]
        )
        levels, _ = trees.grow_trees(
            _feature_matrix(sample, features),
            np.arange(len(sample))[:, None],
            tree_draws,
        )
        nodes = _build_node_table(levels, features)
        for index, name in enumerate([*by, "tree_no"]):
            nodes = nodes.add_column(
                index, name, pa.repeat(sample[name][0], len(nodes))
            )
        return nodes

    features_df = rows.select(
        *by, *row_key, *(col(name).cast("double") for name in features)
    )
    samples = tree_samples(features_df, row_key, by, settings)
    schema = StructType(
        [*samples.select(*by).schema.toNullable(), *StructType.fromDDL(_NODE_COLUMNS)]
    )
    return samples.groupBy(*by, "tree_no").applyInArrow(fit_tree, schema)


def tree_samples(
    rows: DataFrame, row_key: Sequence[str], by: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Draw an independent uniform sample per ``tree_no`` from each group with at least two rows.

    Each tree samples row indices based on the group's exact count. Since row order is arbitrary, the
    distinct sampled indices are mapped to the rows with the lowest hashes. This is equivalent to
    numbering all rows at random, but only the rows sampled by some tree need to be located.
    """
    group_sizes = stage(
        rows.groupBy(*by)
        .agg(count_distinct(*row_key).alias("_size"))
        .filter("_size > 1")
    )

    def sample_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_index, size in enumerate(batch["_size"].to_pylist()):
                indices = trees.draw_samples(
                    size, settings.trees, settings.sample_size, settings.seed
                )
                ranks = np.unique(indices.ravel(), return_inverse=True)[1] + 1
                tree_no = np.tile(
                    np.arange(settings.trees, dtype=np.int32), len(indices)
                )
                group_rows = batch.take(np.full(len(ranks), group_index))
                yield group_rows.append_column(
                    "tree_no", pa.array(tree_no)
                ).append_column("_rank", pa.array(ranks))

    sampled_ranks = group_sizes.mapInArrow(
        sample_ranks,
        StructType(list(group_sizes.schema))
        .add("tree_no", "integer")
        .add("_rank", "long"),
    )
    # Prefilter by hash, oversampling so that the probability of retaining too few rows is below 1e-20.
    max_samples = settings.trees * settings.sample_size
    row_hash = xxhash64(lit(settings.seed), *row_key)
    is_candidate = (row_hash / float(2**64) + 0.5) * col(
        "_size"
    ) <= max_samples + 10 * math.sqrt(max_samples) + 100
    sized_df = (
        rows.join(group_sizes, list(by))
        if by
        else rows.withColumn("_size", lit((group_sizes.first() or [0])[0]))
    )
    candidates = sized_df.filter(is_candidate).distinct()
    ranked_df = candidates.withColumn(
        "_rank", row_number().over(Window.partitionBy(*by).orderBy(row_hash, *row_key))
    )
    return ranked_df.join(sampled_ranks, [*by, "_rank"]).select(
        "tree_no", *rows.columns
    )


def forest_scorer(
    model: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> Callable[[DataFrame], DataFrame]:
    """Load a model once, and return a transformation that adds ``mean_path_length`` and ``score``.

    Each row is scored by its group's forest. Both columns are null if the group has no forest.
    """
    nodes = model.limit(max_broadcast_nodes + 1).toArrow().combine_chunks()
    if len(nodes) > max_broadcast_nodes:
        return lambda rows: _score_by_shuffle(rows, model, features, by)
    forests = model.sparkSession.sparkContext.broadcast(
        {
            group_key: nodes.take(indices)
            for group_key, indices in _iter_groups(nodes, by)
        }
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers: dict[tuple, _ForestScorer] = {}
        for batch in map(pa.table, batches):
            points = _feature_matrix(batch, features)
            results = np.full((len(batch), 2), np.nan)
            for group_key, indices in _iter_groups(batch, by):
                if group_key in forests.value:
                    if group_key not in scorers:
                        scorers[group_key] = _ForestScorer(
                            forests.value[group_key], features
                        )
                    results[indices] = scorers[group_key](points[indices])
            yield from with_doubles(batch, _SCORE_COLUMNS, results).to_batches()

    return lambda rows: rows.mapInArrow(
        score_batches, schema_with_doubles(rows, _SCORE_COLUMNS)
    )


def score_each_series(
    series: DataFrame,
    features: Sequence[str],
    keys: Keys,
    contamination: float,
    settings: ForestSettings = ForestSettings(),
    explain: bool = False,
) -> DataFrame:
    """Train a forest on each series' standardized features and add a ``score`` for every month.

    ``threshold`` is the ``contamination`` quantile of the series' scores; both are null for single-month
    series. With ``explain``, also add the feature contributions ``<feature>_credit``: the number of
    times splits on that feature halved the node size along the month's path, averaged over the trees.
    """
    output_cols = [
        "score",
        "threshold",
        *(f"{name}_credit" for name in features if explain),
    ]
    draws = trees.make_random_draws(
        settings.trees, settings.sample_size, len(features), settings.seed
    )

    def fit_and_score(block: np.ndarray) -> np.ndarray:
        n_series, n_months, n_features = block.shape
        results = np.full((n_series, n_months, len(output_cols)), np.nan)
        if n_months < 2:
            return results
        if n_months > settings.sample_size and n_series > 1:
            return np.concatenate(
                [fit_and_score(series_values[None]) for series_values in block]
            )
        points = _standardize_block(block).reshape(-1, n_features)
        month_indices = trees.draw_samples(
            n_months, settings.trees, settings.sample_size, settings.seed
        )
        samples = (
            month_indices[:, None, :] + n_months * np.arange(n_series)[:, None]
        ).reshape(len(month_indices), -1)
        levels, slots = trees.grow_trees(points, samples, draws)
        if n_months > len(month_indices):
            slots = trees.find_leaf_slots(levels, points)
        slots = slots.reshape(n_months, n_series, settings.trees).swapaxes(0, 1)
        results[:, :, 0] = _anomaly_score(
            trees.path_lengths(levels).take(slots).mean(axis=2), len(month_indices)
        )
        results[:, :, 1] = np.quantile(
            results[:, :, 0], contamination, axis=1, keepdims=True
        )
        if explain:
            results[:, :, 2:] = (
                trees.feature_contributions(levels, n_features)
                .take(slots, axis=0)
                .mean(axis=2)
            )
        return results

    input_cols = [col(name) for name in features]
    return apply_to_series(
        series,
        keys,
        input_cols,
        fit_and_score,
        output_cols,
        _PAIRS_PER_BLOCK // settings.trees,
    )


class _ForestScorer:
    """Scores points with a single forest reconstructed from the node table."""

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        tree_no, node_no, depths, sizes, splits = (
            nodes[name].to_numpy()
            for name in ("tree_no", "node_no", "depth", "row_count", "split_value")
        )
        feature_to_index = {
            None: 0,
            **{name: index for index, name in enumerate(features)},
        }
        split_features = np.array(
            [feature_to_index[name] for name in nodes["feature"].to_pylist()]
        )
        self.levels = []
        for depth in range(depths.max() + 1):
            depth_mask = depths == depth
            n_slots = (tree_no.max() + 1) * 2**depth
            slots = (tree_no[depth_mask] - 1) * 2**depth + node_no[depth_mask]
            level = trees.make_leaf_level(np.zeros(n_slots, np.intp))
            level.size[slots], level.feature[slots] = (
                sizes[depth_mask],
                split_features[depth_mask],
            )
            level.split[slots] = np.where(
                np.isnan(splits[depth_mask]), np.inf, splits[depth_mask]
            )
            self.levels.append(level)
        self.lengths = trees.path_lengths(self.levels)
        self.sample_size = sizes.max()

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return the mean path length and anomaly score of each point."""
        blocks = np.array_split(
            points, len(points) * len(self.levels[0].size) // _PAIRS_PER_BLOCK + 1
        )
        mean_lengths = np.concatenate(
            [
                self.lengths.take(trees.find_leaf_slots(self.levels, block)).mean(
                    axis=1
                )
                for block in blocks
            ]
        )
        return np.column_stack(
            [mean_lengths, _anomaly_score(mean_lengths, self.sample_size)]
        )


def _score_by_shuffle(
    rows: DataFrame, model: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Score rows by salting each group into buckets of bounded size and replicating its forest to each bucket."""
    group_hash = xxhash64(lit(0), *by).alias("_group")
    bucket_counts = stage(
        rows.groupBy(group_hash).agg(
            ceil(count("*") / ROWS_PER_SCORING_TASK).alias("_parts")
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.select("*", group_hash).join(bucket_counts, "_group")

    salted_df = with_bucket_count(rows).select(
        *rows.columns, pmod(xxhash64(*rows.columns), "_parts").alias("_part")
    )
    replicated_model = with_bucket_count(model).select(
        *model.columns, explode(sequence(lit(0), col("_parts") - 1)).alias("_part")
    )

    def score_bucket(bucket: pa.Table, nodes: pa.Table) -> pa.Table:
        results = np.full((len(bucket), 2), np.nan)
        if len(bucket) and len(nodes):
            results = _ForestScorer(nodes, features)(_feature_matrix(bucket, features))
        return with_doubles(bucket.drop_columns("_part"), _SCORE_COLUMNS, results)

    schema = schema_with_doubles(rows, _SCORE_COLUMNS)
    return (
        salted_df.groupBy(*by, "_part")
        .cogroup(replicated_model.groupBy(*by, "_part"))
        .applyInArrow(score_bucket, schema)
    )


def _standardize_block(block: np.ndarray) -> np.ndarray:
    """Standardize each series' features. Features that are constant up to floating-point error become 0."""
    std = block.std(axis=1, keepdims=True)
    return (block - block.mean(axis=1, keepdims=True)) / np.where(
        std < MARGIN, np.inf, std
    )


def _anomaly_score(mean_path_length: np.ndarray, sample_size: int) -> np.ndarray:
    return -np.exp2(-mean_path_length / trees.expected_path_length(sample_size))


def _feature_matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [rows[name].cast(pa.float64()).to_numpy() for name in features]
    )


def _iter_groups(
    rows: pa.Table, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the key and row indices of each ``by`` group."""
    row_indices = np.arange(len(rows))
    if not by:
        yield from [((), row_indices)] if len(rows) else []
        return
    indexed = rows.select(by).append_column("_row", pa.array(row_indices))
    grouped = indexed.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for group_key, indices in zip(grouped.select(by).to_pylist(), grouped["_row_list"]):
        yield tuple(group_key.values()), indices.values.to_numpy()


def _build_node_table(levels: list[trees.Level], features: Sequence[str]) -> pa.Table:
    tables = []
    for depth, level in enumerate(levels):
        slots = np.flatnonzero(level.size)
        is_leaf = np.isinf(level.split[slots])
        columns = {
            "node_no": pa.array(2**depth + slots, pa.int32()),
            "depth": pa.array(np.full(len(slots), depth), pa.int32()),
            "row_count": pa.array(level.size[slots], pa.int32()),
            "feature": pa.array(features).take(
                pa.array(level.feature[slots], mask=is_leaf)
            ),
            "split_value": pa.array(level.split[slots], mask=is_leaf),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)
