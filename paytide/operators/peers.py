"""K-means clustering of markets into peer groups by their volume mix across payment systems.

Good clusters need many restarts, so these are batched: a single pass over all markets samples the
next k-means++ centroid for every restart, or runs one iteration of every unconverged restart. Only
one row per restart and cluster is collected to the driver.
"""

import json
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    from_json,
    get,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paytide.functions.numeric import to_hundredths
from paytide.functions.systems import SYSTEM_NAMES
from paytide.operators.shares import is_share_eligible

Centroids = list[list[float]]

PEER_GROUPS = 5
RESTARTS = 20

# A restart has converged once at most this fraction of the markets would change cluster.
_CONVERGENCE_TOLERANCE = 0.004


def payment_mix(figures: DataFrame) -> DataFrame:
    """Compute each system's fraction of a market's total volume, for markets with a positive total."""
    volume = to_hundredths(col("volume_mn"))
    fractions = (
        try_divide(
            coalesce(F.sum(when(col("payment_system") == name, volume)), lit(0)),
            F.sum(volume),
        )
        for name in SYSTEM_NAMES
    )
    return (
        figures.filter(is_share_eligible())
        .groupBy("market_id")
        .agg(array(*fractions).alias("mix"), F.sum(volume).alias("total"))
        .filter(col("total") > 0)
        .drop("total")
    )


def cluster_mixes(
    mixes: DataFrame,
    num_clusters: int = PEER_GROUPS,
    seed: int = 42,
    restarts: int = RESTARTS,
) -> tuple[DataFrame, Centroids]:
    """Return the mixes with their ``cluster_no`` and ``distance`` to its centroid, and the list of centroids.

    Clusters are numbered by their lowest market id. ``mixes`` is scanned many times, so stage it first.
    """
    initial_centroids = init_centroids(mixes, num_clusters, seed, restarts)
    if not initial_centroids[0]:
        return mixes.withColumns({"cluster_no": lit(0), "distance": lit(0.0)}), []
    return run_kmeans(mixes, initial_centroids)


def init_centroids(
    mixes: DataFrame, num_clusters: int, seed: int, restarts: int
) -> list[Centroids]:
    """Sample distinct mixes for each restart, weighted by squared distance to the nearest chosen one (k-means++)."""
    initial_centroids: list[Centroids] = [[] for _ in range(restarts)]
    for num_sampled in range(num_clusters):
        weight = array_min("gaps") if num_sampled else lit(1.0)
        random_bits = xxhash64(lit(seed), lit(num_sampled), "restart", "market_id")
        sampling_key = (
            -log((shiftrightunsigned(random_bits, 11) + 1) / float(2**53)) / weight
        )
        candidates = _with_centroid_distances(
            mixes, [{"centres": centroids} for centroids in initial_centroids]
        ).filter(weight > 0)
        samples = (
            candidates.groupBy("restart")
            .agg(min_by("mix", struct(sampling_key, "market_id")))
            .collect()
        )
        if len(samples) < restarts:
            break
        for restart, mix in samples:
            initial_centroids[restart].append(mix)
    return initial_centroids


def run_kmeans(
    mixes: DataFrame, initial_centroids: list[Centroids]
) -> tuple[DataFrame, Centroids]:
    """Run Lloyd's algorithm to convergence for each restart and return the lowest-cost result, as in ``cluster_mixes``.

    An empty cluster is reinitialised with the market farthest from all other centroids.
    """
    num_clusters = len(initial_centroids[0])
    active_states = [
        {"centres": centroids, "earlier": None} for centroids in initial_centroids
    ]
    converged = []
    while active_states:
        next_states = []
        for state, cluster_stats in zip(
            active_states, _summarise_clusters(mixes, active_states)
        ):
            num_reassigned, num_markets, cost = (
                sum(cluster[name] for cluster in cluster_stats)
                for name in ("moved", "markets", "cost")
            )
            means = [cluster.mean for cluster in cluster_stats]
            if len(cluster_stats) < num_clusters:
                while len(means) < num_clusters:
                    means.append(_farthest_mix(mixes, means))
                next_states.append({"centres": means, "earlier": None})
            elif num_reassigned <= _CONVERGENCE_TOLERANCE * num_markets:
                converged.append(
                    (cost, state["earlier"], state["centres"], state["first_markets"])
                )
            else:
                min_market_ids = [cluster.first_market for cluster in cluster_stats]
                next_states.append(
                    {
                        "centres": means,
                        "earlier": state["centres"],
                        "first_markets": min_market_ids,
                    }
                )
        active_states = next_states

    _, previous_centroids, means, min_market_ids = min(converged)
    cluster_order = sorted(range(num_clusters), key=min_market_ids.__getitem__)
    # The means were computed from the assignments to the previous centroids, so return those assignments.
    assignments = _with_centroid_distances(
        mixes, [{"centres": means, "earlier": previous_centroids}]
    )
    cluster_no = array_position(lit(cluster_order), col("former")).cast("int") - 1
    distance = sqrt(get("gaps", "former"))
    clustered = assignments.select(
        *mixes.columns, cluster_no.alias("cluster_no"), distance.alias("distance")
    )
    return clustered, [means[i] for i in cluster_order]


def _with_centroid_distances(mixes: DataFrame, restarts: list[dict]) -> DataFrame:
    """Return one row per market and restart, with ``gaps`` holding the squared distances to the restart's ``centres``.

    ``own`` is the index of the nearest centroid, and ``former`` that of the nearest previous (``earlier``) centroid.
    """
    schema = (
        "array<struct<centres: array<array<double>>, earlier: array<array<double>>>>"
    )
    states = posexplode(from_json(lit(json.dumps(restarts)), schema)).alias(
        "restart", "state"
    )
    # A SQL string is much faster to build than Column expressions, and this runs on every pass.
    squared_distance_sql = " + ".join(
        f"pow(mix[{i}] - centre[{i}], 2)" for i in range(len(SYSTEM_NAMES))
    )
    distances = mixes.select("*", states).selectExpr(
        *mixes.columns,
        "restart",
        f"transform(state.centres, centre -> {squared_distance_sql}) AS gaps",
        f"transform(state.earlier, centre -> {squared_distance_sql}) AS earlier_gaps",
    )
    return distances.selectExpr(
        "*",
        "int(array_position(gaps, array_min(gaps))) - 1 AS own",
        "int(array_position(earlier_gaps, array_min(earlier_gaps))) - 1 AS former",
    )


def _farthest_mix(mixes: DataFrame, centroids: Centroids) -> list[float]:
    return (
        _with_centroid_distances(mixes, [{"centres": centroids}])
        .orderBy(array_min("gaps").desc(), "mix")
        .first()
        .mix
    )


def _summarise_clusters(mixes: DataFrame, restarts: list[dict]) -> list[list[Row]]:
    """Compute the mean, size, cost and reassignment count of each restart's non-empty clusters in one pass.

    Sums use decimals so that the result does not depend on task completion order.
    """
    mean_exprs = (
        f"double(sum(mix[{i}]::decimal(38, 18))) / count(*)"
        for i in range(len(SYSTEM_NAMES))
    )
    cluster_stats = (
        _with_centroid_distances(mixes, restarts)
        .groupBy("restart", "own")
        .agg(
            expr(f"array({', '.join(mean_exprs)})").alias("mean"),
            count("*").alias("markets"),
            count_if(~equal_null("own", "former")).alias("moved"),
            F.sum(array_min("gaps").cast("decimal(38, 9)")).alias("cost"),
            F.min("market_id").alias("first_market"),
        )
    )
    return [
        list(restart_rows)
        for _, restart_rows in groupby(
            sorted(cluster_stats.collect()), lambda row: row.restart
        )
    ]
