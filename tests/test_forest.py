"""Tests for isolation forests and the downstream anomaly reports."""

import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from paytide.jobs import detection
from paytide.operators import anomalies, forest
from paytide.operators.payments import PAYMENT_FEATURES
from paytide.operators.series import MONTH_KEY, series_metrics
from paytide.plans.anomalies import queries
from paytide.plans.growth.queries import zscore_anomalies
from paytide.plans.payments.queries import payment_outlier_scores
from paytide.sources.feeds import read_feed
from tests.support import brute_force
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import (
    feed,
    make_figure_rows,
    make_dataframe,
    month,
    write_data_folder,
)
from tests.support.compare import assert_same_rows

POINTS_SCHEMA = "kind string, id int, x double, y double"


def rank_correlation(first, second) -> float:
    return pd.Series(list(first)).rank().corr(pd.Series(list(second)).rank())


def build_features(spark, rows):
    return anomalies.anomaly_features(
        series_metrics(feed(spark, "monthly_figures", rows))
    )


def detect(spark, rows):
    return anomalies.detect_anomalies(build_features(spark, rows))


@pytest.fixture(scope="module")
def detected(spark, mixed_dir) -> pd.DataFrame:
    return queries.detect_anomalies(spark, mixed_dir).toPandas()


@pytest.fixture(scope="module")
def events(spark, mixed_dir) -> dict:
    return dict(read_feed(spark, mixed_dir, "known_events").collect())


@pytest.fixture(scope="module")
def nodes(spark, mixed_dir) -> list:
    return queries.isolation_forest_fit(spark, mixed_dir).collect()


def test_fitted_trees_are_well_formed(nodes):
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes}
    assert len(nodes_by_key) == len(nodes)
    assert [nodes_by_key[tree_no, 1].row_count for tree_no in range(100)] == [256] * 100
    for node in nodes:
        children = [
            nodes_by_key.get((node.tree_no, 2 * node.node_no + side)) for side in (0, 1)
        ]
        assert node.depth == int(math.log2(node.node_no)) <= 8
        assert node.row_count >= 1
        if node.feature is None:
            assert (node.split_value, children) == (None, [None, None])
        else:
            assert node.row_count == sum(child.row_count for child in children)
    split_counts = Counter(node.feature for node in nodes if node.feature)
    assert set(split_counts) == set(anomalies.SCALED_FEATURES)
    assert max(split_counts.values()) < 1.25 * min(split_counts.values())


def test_scores_match_path_lengths_of_fitted_trees(spark, mixed_dir, nodes):
    scaled_df = queries.standardize_features(spark, mixed_dir)
    scored_rows = (
        queries.isolation_forest_score(spark, mixed_dir)
        .join(scaled_df, MONTH_KEY)
        .collect()
    )
    path_lengths = np.array(
        brute_force.mean_path_lengths(nodes, [row.asDict() for row in scored_rows])
    )
    scores = -(2 ** (-path_lengths / brute_force.average_path_length(256)))

    assert len(scored_rows) == scaled_df.count()
    assert [row.mean_path_length for row in scored_rows] == pytest.approx(
        path_lengths, rel=1e-12
    )
    assert [row.anomaly_raw for row in scored_rows] == pytest.approx(
        scores - np.percentile(scores, 15), abs=1e-12
    )
    assert all(
        (row.anomaly_flag == "ANOMALY") == (row.anomaly_raw < 0) for row in scored_rows
    )


def test_single_complete_month_has_null_scores(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"monthly_figures": make_figure_rows([1, 2, 3])}
    )
    assert_same_rows(
        queries.isolation_forest_score(spark, data_dir),
        [(1, month(2), None, None, None, "NORMAL")],
    )


def test_splits_skip_constant_features_and_stop_at_identical_rows(spark):
    rows = [("two values", i, 7.0, float(i % 2)) for i in range(8)] + [
        ("same", 8, 1.0, 1.0),
        ("same", 9, 1.0, 1.0),
    ]
    model_df = forest.fit_forests(
        make_dataframe(spark, [*rows, ("lone", 10, 1.0, 1.0)] * 2, POINTS_SCHEMA),
        ["x", "y"],
        ["id"],
        ["kind"],
    )
    assert_same_rows(
        model_df.groupBy("kind", "node_no", "row_count", "feature").count(),
        [
            ("two values", 1, 8, "y", 100),
            ("two values", 2, 4, None, 100),
            ("two values", 3, 4, None, 100),
        ]
        + [("same", 1, 2, None, 100)],
    )


def test_large_input_is_sampled_uniformly_regardless_of_partitioning(spark):
    points_df = spark.range(100_000).withColumn(
        "x", (col("id") >= 75_000).cast("double")
    )
    model_nodes = forest.fit_forests(points_df, ["x"], ["id"]).collect()
    top_quartile_counts = [node.row_count for node in model_nodes if node.node_no == 3]
    assert np.mean(top_quartile_counts) == pytest.approx(64, abs=3)
    assert np.std(top_quartile_counts) == pytest.approx(
        math.sqrt(256 * 0.25 * 0.75), rel=0.25
    )
    assert_same_rows(
        forest.fit_forests(points_df.repartition(3), ["x"], ["id"]),
        model_nodes,
        tolerance=0,
    )


@pytest.mark.parametrize("rows", [20_000, 400_000])
def test_tree_sample_overlap_matches_independent_sampling(spark, rows):
    samples = forest.tree_samples(
        spark.range(rows), ["id"], [], forest.ForestSettings()
    ).collect()
    assert Counter(tree_no for tree_no, _ in set(samples)) == dict.fromkeys(
        range(100), 256
    )
    assert len({row.id for row in samples}) == pytest.approx(
        rows * (1 - (1 - 256 / rows) ** 100), rel=0.01
    )


def test_shuffle_scoring_matches_broadcast_scoring(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_SCORING_TASK", 50)
    rng = Random(4)
    rows = [(rng.choice("aab"), i, rng.random(), rng.random()) for i in range(400)]
    points_df = make_dataframe(spark, [*rows, ("lone", 400, 0.0, 0.0)], POINTS_SCHEMA)
    for group_cols in (["kind"], []):
        model_df = forest.fit_forests(points_df, ["x", "y"], ["id"], group_cols)
        shuffled_df = points_df.transform(
            forest.forest_scorer(
                model_df, ["x", "y"], group_cols, max_broadcast_nodes=0
            )
        )
        assert_same_rows(
            shuffled_df,
            points_df.transform(forest.forest_scorer(model_df, ["x", "y"], group_cols)),
        )


def test_payment_scores_correlate_with_reference_forest(spark, mixed_dir):
    payments_df = read_feed(spark, mixed_dir, "payments").dropna(
        subset=["paid_at", "payment_system", "amount_rs"]
    )
    expected = set()
    for row in payments_df.collect():
        delay = (row.received_at - row.paid_at).total_seconds()
        expected.add(
            (row.payment_id, row.payment_system, row.amount_rs, row.paid_at.hour, delay)
        )
    scored_rows = payment_outlier_scores(spark, mixed_dir).collect()
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    for system in ("UPI", "NEFT"):
        system_rows = [row for row in scored_rows if row.payment_system == system]
        points = [
            [float(row[name]) for name in PAYMENT_FEATURES] for row in system_rows
        ]
        assert (
            rank_correlation(
                (row.score for row in system_rows), brute_force.forest_scores(points)
            )
            > 0.9
        )


def test_per_market_scores_correlate_with_reference_forest(detected):
    correlations, mean_abs_errors = [], []
    for _, market_pdf in list(detected.groupby("market_id"))[-40:]:
        if len(market_pdf) >= 20:
            scores = np.array(
                brute_force.forest_scores(
                    market_pdf[list(anomalies.FEATURES)].values.tolist()
                )
            )
            correlations.append(rank_correlation(market_pdf.anomaly_raw, scores))
            mean_abs_errors.append(
                np.abs(
                    market_pdf.anomaly_raw - (scores - np.percentile(scores, 15))
                ).mean()
            )
    assert np.median(correlations) > 0.9
    assert np.median(mean_abs_errors) < 0.02


def test_flags_and_zscores_are_computed_per_market(spark, mixed_dir, detected):
    features_df = queries.anomaly_features(spark, mixed_dir)
    assert_same_rows(detected[features_df.columns].itertuples(index=False), features_df)
    assert ((detected.anomaly_raw < 0) == (detected.anomaly_flag == "ANOMALY")).all()
    assert ((detected.anomaly_raw < 0) == (detected.anomaly_score == -1)).all()
    for _, market_pdf in detected.groupby("market_id"):
        growth = market_pdf.volume_mom_pct
        assert (market_pdf.anomaly_raw < 0).sum() <= math.ceil(
            0.15 * (len(market_pdf) - 1)
        )
        if growth.nunique() > 1:
            assert np.percentile(market_pdf.anomaly_raw, 15) == pytest.approx(
                0, abs=1e-12
            )
            assert list(market_pdf.z_score) == pytest.approx(
                list((growth - growth.mean()) / growth.std()), abs=0.00501
            )


def test_scores_are_independent_of_other_markets_and_row_order(spark):
    rows = make_edge_case_feeds()["monthly_figures"]
    rows += make_figure_rows(range(100, 130), market=-1) + make_figure_rows(
        range(5, 35), market=-2
    )
    all_scored_rows = detect(spark, rows).collect()
    subset_df = detect(spark, [row for row in reversed(rows) if row[0] % 2])
    assert_same_rows(
        subset_df, [row for row in all_scored_rows if row.market_id % 2], tolerance=0
    )


def test_market_with_one_complete_month_is_labelled_normal(spark):
    scored_df = detect(spark, make_figure_rows([1, 2, 3])).select(
        "anomaly_raw", "anomaly_score", "anomaly_flag", "z_score"
    )
    assert_same_rows(scored_df, [(None, 1, "NORMAL", None)])


@pytest.mark.parametrize("length", [40, 300])
def test_injected_value_spike_is_flagged_and_explained(spark, length):
    rng = Random(5)
    volumes = [round(rng.uniform(100, 104), 2) for _ in range(length)]
    volumes[-1] = volumes[-2]
    values = [round(volume * rng.uniform(100, 102), 2) for volume in volumes[:-1]] + [
        90_000
    ]
    rows = make_figure_rows(volumes, values) + make_figure_rows(
        volumes, values, market=2
    )

    explanations_df = anomalies.explain_anomalies(build_features(spark, rows))

    for market in (1, 2):
        top_rows = (
            explanations_df.where(col("market_id") == market)
            .orderBy("anomaly_raw", "contribution_rank")
            .take(3)
        )
        assert {row.report_month for row in top_rows} == {rows[-1][1]}
        assert {row.feature for row in top_rows} == {
            "value_mom_pct",
            "vol_val_divergence",
            "avg_txn_delta",
        }


def test_contributions_cover_only_flagged_months_and_sum_to_100(
    spark, mixed_dir, detected
):
    totals_df = (
        queries.explain_anomalies(spark, mixed_dir)
        .groupBy(*MONTH_KEY, "anomaly_raw")
        .sum("contribution_pct")
    )
    flagged_rows = detected[detected.anomaly_score < 0].itertuples()
    assert_same_rows(
        totals_df,
        [
            (row.market_id, row.report_month, row.anomaly_raw, 100.0)
            for row in flagged_rows
        ],
    )


def test_report_lists_flagged_months_in_order(spark, mixed_dir, detected, events):
    expected = [
        (
            row.market_id,
            row.report_month,
            f"{row.report_month:%B %Y}",
            "SPIKE" if row.volume_mom_pct > 0 else "DIP",
            events.get(row.report_month, "Investigate — no known cause"),
            *(
                f"{value + 0:+.2f}%"
                for value in (
                    row.volume_mom_pct,
                    row.value_mom_pct,
                    row.vol_val_divergence,
                )
            ),
            None if math.isnan(row.z_score) else row.z_score,
        )
        for row in detected[detected.anomaly_score < 0]
        .sort_values(MONTH_KEY)
        .itertuples()
    ]
    assert queries.anomaly_report(spark, mixed_dir).collect() == expected


def test_summary_and_chart_match_anomaly_flags(spark, mixed_dir, detected):
    expected_summary, expected_chart = [], []
    for market, market_pdf in detected.groupby("market_id"):
        normal_growth = market_pdf[market_pdf.anomaly_score > 0].volume_mom_pct
        counts = (
            len(market_pdf),
            len(market_pdf) - len(normal_growth),
            len(normal_growth),
        )
        expected_summary.append(
            (
                market,
                *counts,
                normal_growth.mean(),
                normal_growth.max(),
                normal_growth.min(),
            )
        )
        for row in market_pdf.itertuples():
            normal_labels = (
                "Normal growth" if row.volume_mom_pct >= 0 else "Normal dip",
                None,
            )
            anomaly_labels = (
                "Anomaly month",
                f"{row.report_month:%b %Y}\nZ={row.z_score + 0}",
            )
            labels = normal_labels if row.anomaly_score > 0 else anomaly_labels
            expected_chart.append(
                (market, row.report_month, market_pdf.volume_mom_pct.mean(), *labels)
            )
    assert_same_rows(queries.anomaly_summary(spark, mixed_dir), expected_summary)
    chart_df = queries.anomaly_chart_series(spark, mixed_dir)
    assert_same_rows(
        chart_df.select(*MONTH_KEY, "mean_growth", "growth_class", "point_label"),
        expected_chart,
    )


def test_detector_agreement_counts_forest_and_zscore_flags(
    spark, mixed_dir, detected, events
):
    joined_pdf = detected.merge(
        zscore_anomalies(spark, mixed_dir).toPandas(), on=MONTH_KEY
    )
    expected = []
    for report_month, month_pdf in joined_pdf.groupby("report_month"):
        forest_flags = month_pdf.anomaly_flag_x == "ANOMALY"
        zscore_flags = month_pdf.anomaly_flag_y == "ANOMALY"
        counts = map(
            int,
            (
                len(month_pdf),
                zscore_flags.sum(),
                forest_flags.sum(),
                (forest_flags & zscore_flags).sum(),
            ),
        )
        expected.append(
            (
                report_month,
                *counts,
                (forest_flags == zscore_flags).mean() * 100,
                events.get(report_month),
            )
        )
    assert_same_rows(queries.detector_agreement(spark, mixed_dir), expected)


def test_scores_are_consistent_across_output_tables(spark, tmp_path):
    series_df = series_metrics(
        feed(
            spark,
            "monthly_figures",
            make_figure_rows([100 + i * i % 17 for i in range(24)]),
        )
    )
    store = detection.detect_series_anomalies(series_df, str(tmp_path))
    scored_df = store.read(detection.SCORED_MONTHS)
    results_df = store.read(detection.ANOMALY_RESULTS)

    assert store.notes[detection.SCORED_MONTHS] == {"rows": 22, "flagged": 4}
    assert_same_rows(store.read(detection.SCORED_MONTHS_CSV), scored_df, tolerance=0)
    assert_same_rows(
        results_df.drop("id"), scored_df.select(results_df.columns[1:]), tolerance=0
    )
    assert results_df.select("id").distinct().count() == 22
