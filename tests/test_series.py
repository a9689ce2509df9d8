"""Tests for growth, z-scores and other time series metrics, using hand-computed examples."""

import math
import statistics
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import add_months, col, floor, lit, sqrt, when

from paytide.jobs import models
from paytide.operators import analyses, robust
from paytide.operators.batched import apply_to_series
from paytide.operators.forecast import backtest_forecast
from paytide.operators.series import MONTH_KEY, descending_rank, series_metrics
from paytide.sources.feeds import read_feed
from tests.support import brute_force
from tests.support.builders import feed, make_figure_rows, month
from tests.support.compare import assert_same_rows, column


def build_series(spark, volumes, values=None):
    return series_metrics(
        feed(spark, "monthly_figures", make_figure_rows(volumes, values))
    )


@pytest.fixture(scope="module")
def mixed_series(spark, mixed_dir):
    return series_metrics(read_feed(spark, mixed_dir, "monthly_figures"))


def growth_by_market(series_df):
    rows = series_df.dropna(subset="volume_mom_pct").orderBy(MONTH_KEY).collect()
    return [
        list(market_rows)
        for _, market_rows in groupby(rows, key=lambda row: row.market_id)
    ]


def test_growth_forward_fills_nulls_and_avoids_division_by_zero(spark):
    series_df = build_series(
        spark, [None, 100, None, 110, 0, 5], [1, 100, 100, 110, 1, None]
    )
    assert column(series_df, "volume_mom_pct") == [None, None, 0, 10, -100, None]
    assert column(series_df, "avg_txn_value_rs") == [None, 10, None, 10, None, None]


def test_dataframe_without_keys_is_treated_as_single_series(spark):
    figures_df = feed(spark, "monthly_figures", make_figure_rows([5, 7, None, 3] * 4))
    expected_df = analyses.growth_timeline(series_metrics(figures_df)).drop("market_id")
    assert_same_rows(
        analyses.growth_timeline(
            series_metrics(figures_df.drop("market_id"), keys=()), keys=()
        ),
        expected_df,
    )


def test_null_volumes_rank_first_and_are_excluded_from_totals(spark):
    timeline_df = analyses.growth_timeline(build_series(spark, [None, 5, 5, 1]))
    assert column(timeline_df, "volume_rank_in_fy") == [1, 2, 2, 4]
    assert column(timeline_df, "fy_cumulative_volume_mn") == [None, 5, 10, 11]
    nulls_last_df = timeline_df.withColumn(
        "rank", descending_rank("volume_mn", ["market_id"], nulls_first=False)
    )
    assert column(nulls_last_df, "rank") == [4, 1, 1, 3]


def test_rolling_mean_rounds_half_away_from_zero(spark):
    trend_df = analyses.ticket_size_trend(build_series(spark, [10, 10], [10.01, 10.02]))
    assert column(trend_df, "rolling_3m_avg_txn_value") == [10.01, 10.02]


def make_growth_figures(spark, markets):
    rows = [
        row
        for market, values in enumerate(markets)
        for row in make_figure_rows([1] * len(values), values, market)
    ]
    return feed(spark, "monthly_figures", rows).withColumn(
        "volume_mom_pct", col("value_cr").cast("double")
    )


def test_zscore_equal_to_threshold_is_normal(spark):
    baselines = [Decimal(text) for text in ("0", "0.33", "100.01")]
    markets = [
        [base] * 3 + [base + Decimal("0.07") * step]
        for base in baselines
        for step in range(1, 60)
    ]
    flags_df = analyses.zscore_anomalies(make_growth_figures(spark, markets)).select(
        "z_score", "anomaly_flag"
    )
    assert_same_rows(flags_df.distinct(), [(-0.5, "NORMAL"), (1.5, "NORMAL")])


def test_zscore_just_below_rounding_midpoint_rounds_down(spark):
    # A single outlier in 64 otherwise equal months has a z-score of exactly 7.875; any noise puts it just below.
    markets = [[0] * 63 + [10**10], [1] + [0] * 62 + [10**10]]
    outliers_df = analyses.zscore_anomalies(make_growth_figures(spark, markets)).filter(
        "z_score > 1"
    )
    assert column(outliers_df, "z_score", "market_id") == [7.88, 7.87]


def test_constant_growth_has_null_zscore(spark):
    result_df = analyses.zscore_anomalies(make_growth_figures(spark, [[0.1] * 7]))
    assert_same_rows(
        result_df.select("stddev_growth", "z_score", "anomaly_flag").distinct(),
        [(0.0, None, "NORMAL")],
        0,
    )


def test_zscore_trim_matches_brute_force(mixed_series):
    expected = [
        (row.market_id, row.report_month, row.volume_mom_pct, *result)
        for market_rows in growth_by_market(mixed_series)
        for row, result in zip(
            market_rows,
            brute_force.zscore_trim([row.volume_mom_pct for row in market_rows]),
        )
    ]
    assert max(row[3] or 0 for row in expected) > 1
    assert_same_rows(robust.iterative_zscore_trim(mixed_series), expected)


def test_series_are_not_split_at_arrow_batch_or_chunk_boundaries(spark):
    months_df = spark.range(150_000).select(
        floor(sqrt("id")).alias("market_id"),
        add_months(lit(month(0)), (col("id") % 1000).cast("int")).alias("report_month"),
    )

    def compute_series_length(block):
        return block * block.shape[1]

    result_df = apply_to_series(
        months_df.coalesce(1),
        ["market_id"],
        [lit(1)],
        compute_series_length,
        ["length"],
    )
    lengths_df = result_df.groupBy("market_id", "length").count()
    assert lengths_df.filter("length != count").isEmpty()
    assert_same_rows(lengths_df.drop("length"), months_df.groupBy("market_id").count())


def test_median_polish_matches_brute_force(mixed_series):
    expected = []
    for market_rows in growth_by_market(mixed_series):
        inputs = zip(
            *(
                (row.volume_mom_pct, row.financial_year, row.report_month.month)
                for row in market_rows
            )
        )
        expected += [
            (
                row.market_id,
                row.report_month,
                row.financial_year,
                row.volume_mom_pct,
                *effects,
            )
            for row, effects in zip(market_rows, brute_force.median_polish(*inputs))
        ]
    assert_same_rows(robust.seasonal_median_polish(mixed_series), expected)


def test_forecast_recovers_trend_and_seasonality_despite_unit_error(spark):
    volumes = [
        round(1000 * 1.02**i * (1 + 0.2 * math.sin(i * math.pi / 6)), 2)
        for i in range(51)
    ]
    reported_volumes = [*volumes[:20], volumes[20] * 1000, None, 0, *volumes[23:]]
    too_short_rows = make_figure_rows([1] * 23, market=2)
    inactive_rows = make_figure_rows([3] * 24, market=3)

    backtest_df = backtest_forecast(
        feed(
            spark,
            "monthly_figures",
            make_figure_rows(reported_volumes) + too_short_rows + inactive_rows,
        )
    )

    assert (
        column(backtest_df, "report_month", *MONTH_KEY)
        == [month(48), month(49), month(50)] * 2
    )
    assert column(backtest_df, "forecast_volume_mn", *MONTH_KEY) == pytest.approx(
        [*volumes[48:], 3, 3, 3], rel=1e-3
    )
    assert column(backtest_df, "actual_volume_mn", *MONTH_KEY)[3:] == [None] * 3


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    figures_df = read_feed(spark, sample_dir, "monthly_figures")
    store = models.backtest_volume_forecast(figures_df, str(tmp_path))
    backtest_df = store.read(models.BACKTEST)
    errors = store.notes[models.BACKTEST]

    rows_with_actuals = backtest_df.filter("actual_volume_mn > 0").collect()
    relative_errors = [
        abs(row.forecast_volume_mn / float(row.actual_volume_mn) - 1)
        for row in rows_with_actuals
    ]
    assert errors["forecast"] == pytest.approx(statistics.median(relative_errors))
    assert errors["forecast"] < errors["baseline"] / 2

    is_history = col("report_month") < min(
        row.report_month for row in rows_with_actuals
    )
    masked_backtest_df = backtest_forecast(
        figures_df.withColumn("volume_mn", when(is_history, col("volume_mn")))
    )
    assert_same_rows(
        masked_backtest_df.drop("actual_volume_mn"),
        backtest_df.drop("actual_volume_mn"),
        tolerance=0,
    )
