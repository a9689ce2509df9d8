"""Tests for percentiles, sketches and clustering, validated against reference results."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from paytide.functions.fiscal import fiscal_year_label
from paytide.jobs import models
from paytide.operators import payments, peers
from paytide.operators.percentiles import exact_percentiles
from paytide.plans.anomalies.queries import (
    approx_contamination_threshold,
    contamination_flag,
)
from paytide.sources.feeds import read_feed
from tests.support.builders import make_dataframe
from tests.support.compare import assert_same_rows

MIX_SCHEMA = "market_id bigint, mix array<double>"


@pytest.fixture(scope="module")
def mixed_payments(spark, mixed_dir):
    return read_feed(spark, mixed_dir, "payments")


def assert_near_rank(values, estimate: float, fraction: float) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (fraction + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (fraction - 0.001) * len(values) - 1
    )


@pytest.mark.parametrize("max_sorted", [1000, 1])
def test_exact_percentiles_match_numpy(spark, max_sorted):
    rng = Random(6)
    groups = {
        "one": [3.0],
        "ties": [rng.choice([-0.0, 0.0, 1.0]) for _ in range(200)],
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(200)],
        None: [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 200) for _ in range(200)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    fractions = {"least": 0.0, "low": 0.15, "median": 0.5, "greatest": 1.0}
    df = make_dataframe(spark, rows, "name string, x double")
    actual_df = exact_percentiles(df, "x", fractions, ["name"], max_sorted=max_sorted)
    expected = [
        (name, *np.quantile(values, list(fractions.values())))
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected, tolerance=0)


def test_approx_ticket_quantiles_are_within_rank_tolerance(mixed_payments):
    amounts = defaultdict(list)
    for row in (
        mixed_payments.dropna(subset=["paid_at", "amount_rs"]).distinct().collect()
    ):
        amounts[row.payment_system, row.paid_at.date().replace(day=1)].append(
            float(row.amount_rs)
        )
    estimates = payments.approx_ticket_quantiles(mixed_payments).collect()
    assert {row[:2]: row.txn_count for row in estimates} == {
        key: len(values) for key, values in amounts.items()
    }
    for row in estimates:
        for estimate, fraction in zip(row[3:], (0.1, 0.5, 0.9, 0.99)):
            assert_near_rank(amounts[row[:2]], estimate, fraction)


def test_merged_sketches_estimate_distinct_participants_per_month_and_year(
    mixed_payments,
):
    participants = defaultdict(lambda: (set(), set()))
    dated_df = mixed_payments.dropna(subset="paid_at").withColumn(
        "year", fiscal_year_label(col("paid_at"))
    )
    for row in dated_df.collect():
        for period in (None, row.paid_at.date().replace(day=1)):
            payers, banks = participants[row.payment_system, row.year, period]
            payers.add(row.payer_id)
            banks.add(row.bank_code)
    estimates = payments.active_participants(
        payments.participant_sketches(mixed_payments)
    ).collect()
    assert sorted(map(repr, (row[:3] for row in estimates))) == sorted(
        map(repr, participants)
    )
    for row in estimates:
        assert row[3:] == pytest.approx(
            [len(ids - {None}) for ids in participants[row[:3]]], rel=0.03
        )


def test_yearly_thresholds_approximate_15th_percentile(spark, mixed_dir):
    scores = defaultdict(list)
    scored_df = contamination_flag(spark, mixed_dir)
    for year, score in scored_df.select(
        fiscal_year_label(col("report_month")), "score"
    ).collect():
        scores[year].append(score)
    thresholds = approx_contamination_threshold(spark, mixed_dir).collect()
    assert {row.financial_year: row.row_count for row in thresholds} == {
        year: len(values) for year, values in scores.items()
    }
    for row in thresholds:
        assert_near_rank(scores[row.financial_year], row.threshold, 0.15)
        assert row.flagged_count == sum(
            score < row.threshold for score in scores[row.financial_year]
        )


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(50):
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_dists.argmin(axis=1) == label].mean(axis=0)
                for label in set(sq_dists.argmin(axis=1))
            ]
        )
    return sq_dists.min(axis=1).sum()


def assert_near_optimal_clusters(assignments_df, centroids) -> None:
    rows = assignments_df.orderBy("market_id").collect()
    points = np.array([row.mix for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    distances = np.linalg.norm(points[:, None] - np.array(centroids), axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert list(dict.fromkeys(labels)) == list(range(5))
    assert np.array(centroids) == pytest.approx(
        np.array([points[labels == label].mean(axis=0) for label in range(5)])
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.995
    assert (assigned_distances**2).sum() <= 1.1 * min(
        reference_kmeans_cost(points, seed) for seed in range(20)
    )


@pytest.mark.parametrize("data_set", ["sample_dir", "mixed_dir"])
def test_peer_group_clusters_are_near_optimal(spark, request, tmp_path, data_set):
    figures_df = read_feed(spark, request.getfixturevalue(data_set), "system_figures")
    store = models.find_peer_groups(figures_df, str(tmp_path))
    centroids = [
        row.mean_mix
        for row in store.read(models.PEER_GROUP_MEANS).orderBy("cluster_no").collect()
    ]
    assert_near_optimal_clusters(store.read(models.PEER_GROUPS), centroids)
    assert np.sum(centroids, axis=1) == pytest.approx(np.ones(5))


def test_clustering_large_input_uses_all_rows_and_is_deterministic(spark):
    points = np.random.default_rng(7).dirichlet([8, 1, 1, 1, 1, 1], 2500).tolist()
    mixes_df = make_dataframe(spark, list(enumerate(points)), MIX_SCHEMA)
    assignments_df, centroids = peers.cluster_mixes(mixes_df, restarts=4)
    assert_near_optimal_clusters(assignments_df, centroids)
    assert peers.cluster_mixes(mixes_df.repartition(3), restarts=4)[1] == centroids


def test_kmeans_reinitializes_empty_cluster(spark):
    mixes = [[share, 1 - share, 0.0, 0.0, 0.0, 0.0] for share in (0.0, 0.25, 1.0)]
    assignments_df, _ = peers.run_kmeans(
        make_dataframe(spark, list(enumerate(mixes)), MIX_SCHEMA),
        [[mixes[0], [9.0] * 6]],
    )
    assert_same_rows(
        assignments_df.select("market_id", "cluster_no"), [(0, 0), (1, 0), (2, 1)]
    )


def test_cluster_count_is_capped_by_distinct_mixes(spark):
    card_mix = [0.0, 0.0, 0.0, 0.0, 0.5, 0.5]
    instant_mix = [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assignments_df, _ = peers.cluster_mixes(
        make_dataframe(
            spark, [(3, instant_mix), (1, card_mix), (2, instant_mix)], MIX_SCHEMA
        )
    )
    assert_same_rows(
        assignments_df,
        [(1, card_mix, 0, 0.0), (2, instant_mix, 1, 0.0), (3, instant_mix, 1, 0.0)],
    )
