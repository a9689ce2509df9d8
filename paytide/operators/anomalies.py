"""Anomaly detection for monthly series: feature engineering, standardization and score thresholding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    rint,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from paytide.functions.fiscal import calendar_attributes, fiscal_year_label
from paytide.functions.labels import anomaly_flag, is_anomaly
from paytide.functions.numeric import growth_divergence, percent_change, percent_of
from paytide.operators.forest import ForestSettings, score_each_series
from paytide.operators.percentiles import exact_percentiles
from paytide.operators.series import MARKET_KEY, Keys, lag_non_null
from paytide.operators.zscores import MARGIN, with_zscores
from paytide.session import stage

FEATURES = (
    "volume_mom_pct",
    "value_mom_pct",
    "vol_val_divergence",
    "avg_txn_delta",
    "fy_position",
)
SCALED_FEATURES = tuple(f"{name}_std" for name in FEATURES)

# Expected fraction of anomalous months.
CONTAMINATION = 0.15

_FEATURE_TABLE_COLUMNS = (
    "report_month",
    "month_name",
    "calendar_year",
    "financial_year",
    "fy_month_num",
    "volume_mn",
    "value_cr",
    "volume_mom_pct",
    "value_mom_pct",
    "avg_txn_value_rs",
    "banks_live",
    "vol_val_divergence",
    "avg_txn_delta",
    "fy_position",
)
# Accuracy for percentile_approx: the relative rank error is at most 1/2000.
_THRESHOLD_ACCURACY = 2000


def anomaly_features(
    series: DataFrame, keys: Keys = MARKET_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the five model features for months with complete data, passing through the ``keep`` columns.

    The features measure change rather than magnitude, because high values are normal in a growing
    series. The ticket size delta is computed only across months with non-null growth, so the first
    two months of each series are dropped.
    """
    ticket_size = col("avg_txn_value_rs")
    calendar = calendar_attributes(col("report_month"))
    return (
        series.dropna(subset=["volume_mom_pct", "value_mom_pct"])
        .withColumns(
            {
                **calendar,
                "vol_val_divergence": growth_divergence(
                    col("volume_mom_pct"), col("value_mom_pct")
                ),
                "avg_txn_delta": percent_change(
                    ticket_size, lag_non_null(ticket_size, keys)
                ),
                "fy_position": calendar["fy_month_num"],
            }
        )
        .dropna(subset=["volume_mn", "value_cr", "banks_live", "avg_txn_delta"])
        .select(*keys, *_FEATURE_TABLE_COLUMNS, *keep)
    )


def standardize(
    features: DataFrame, keys: Keys = MARKET_KEY, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``<column>_std``, the z-score within each series using the population standard deviation.

    A feature that is constant within a series is scaled to 0.
    """
    window = Window.partitionBy(*keys)
    moments, scaled = {}, {}
    for name in columns:
        moments[f"_mean_{name}"] = avg(name).over(window)
        moments[f"_spread_{name}"] = stddev_pop(name).over(window)
        centered = col(name) - col(f"_mean_{name}")
        stddev = col(f"_spread_{name}")
        scaled[f"{name}_std"] = when(stddev < MARGIN, 0.0).otherwise(centered / stddev)
    return features.withColumns(moments).withColumns(scaled).drop(*moments)


def with_anomaly_flags(
    scored: DataFrame, threshold: Column, margin: float = 0.0
) -> DataFrame:
    """Add ``anomaly_raw`` (score minus threshold) and flag the rows where it is below ``-margin``."""
    is_outlier = col("anomaly_raw") < -margin
    return scored.withColumn("anomaly_raw", col("score") - threshold).withColumns(
        {
            "anomaly_score": when(is_outlier, -1).otherwise(1),
            "anomaly_flag": anomaly_flag(is_outlier),
        }
    )


def contamination_flag(
    scored: DataFrame,
    keys: Keys = MARKET_KEY,
    contamination: float = CONTAMINATION,
    margin: float = 0.0,
) -> DataFrame:
    """Flag months whose ``score`` is below the ``contamination`` quantile of their series."""
    threshold = percentile("score", contamination).over(Window.partitionBy(*keys))
    return with_anomaly_flags(
        scored.withColumn("threshold", threshold), col("threshold"), margin
    )


def pooled_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> float | None:
    """Return the exact ``contamination`` quantile of scores across all series, or None if there are no scores."""
    return (
        exact_percentiles(scored, "score", {"threshold": contamination})
        .first()
        .threshold
    )


def distance_scores(features: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Compute a model-free baseline score: the negative standardized Euclidean distance from the series mean."""
    sum_of_squares = sum(col(name) * col(name) for name in SCALED_FEATURES)
    return standardize(features, keys).select(
        *keys, "report_month", (-sqrt(sum_of_squares)).alias("score")
    )


def approx_contamination_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Estimate the ``contamination`` quantile of scores per financial year and count the rows below it."""
    scores = stage(
        scored.select(
            fiscal_year_label(col("report_month")).alias("financial_year"), "score"
        )
    )
    yearly_thresholds = scores.groupBy("financial_year").agg(
        percentile_approx("score", contamination, _THRESHOLD_ACCURACY).alias(
            "threshold"
        )
    )
    return (
        scores.join(broadcast(yearly_thresholds), "financial_year")
        .groupBy("financial_year")
        .agg(
            count("*").alias("row_count"),
            F.max("threshold").alias("threshold"),
            count_if(col("score") < col("threshold")).alias("flagged_count"),
        )
    )


def detect_anomalies(
    features: DataFrame,
    keys: Keys = MARKET_KEY,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Flag anomalous months by fitting a separate isolation forest to each series.

    The ``z_score`` of volume growth and its baseline ``mean_growth`` are informational and do not
    affect the flag. Non-feature columns are passed through.
    """
    zscored = with_zscores(features, keys).select(
        *features.columns,
        (rint("z_hundredths") / 100).alias("z_score"),
        col("avg_growth").alias("mean_growth"),
    )
    scored = score_each_series(zscored, FEATURES, keys, contamination, settings)
    return with_anomaly_flags(scored, col("threshold")).select(
        *features.columns,
        "anomaly_score",
        "anomaly_raw",
        "anomaly_flag",
        "z_score",
        "mean_growth",
    )


def explain_anomalies(
    features: DataFrame,
    keys: Keys = MARKET_KEY,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return feature attributions for each month flagged by ``detect_anomalies``, one row per feature.

    Each split credits its feature with log2(parent size / child size), so a split that leaves the
    month in a node a quarter of the size earns 2. ``contribution_pct`` is a feature's share of the
    total credit in the same trees that flagged the month, and ``deviation`` is the feature's signed
    z-score within the series.
    """
    standardized = standardize(features.select(*keys, "report_month", *FEATURES), keys)
    scored = score_each_series(
        standardized, FEATURES, keys, contamination, settings, explain=True
    )
    total_credit = sum(col(f"{name}_credit") for name in FEATURES)
    contributions = array(
        *(
            struct(
                percent_of(col(f"{name}_credit"), total_credit).alias(
                    "contribution_pct"
                ),
                lit(name).alias("feature"),
                col(name).cast("double").alias("feature_value"),
                col(scaled_name).alias("deviation"),
            )
            for name, scaled_name in zip(FEATURES, SCALED_FEATURES)
        )
    )
    return (
        with_anomaly_flags(scored, col("threshold"))
        .filter(is_anomaly())
        .select(
            *keys,
            "report_month",
            "anomaly_raw",
            posexplode(sort_array(contributions, asc=False)),
        )
        .select(
            *keys,
            "report_month",
            "anomaly_raw",
            "col.feature",
            "col.feature_value",
            "col.deviation",
            "col.contribution_pct",
            (col("pos") + 1).alias("contribution_rank"),
        )
    )
