"""Queries that detect, explain and report anomalous months."""

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import detection, models
from paytide.operators import anomalies, reports, robust
from paytide.operators.analyses import zscore_anomalies
from paytide.operators.series import MONTH_KEY, series_metrics
from paytide.operators.zscores import MARGIN
from paytide.session import create_scratch_folder, stage
from paytide.sources.feeds import read_feed, read_feed_repartitioned


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five model features for each market's complete months."""
    return anomalies.anomaly_features(_read_series(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five features within each market."""
    return anomalies.standardize(anomaly_features(spark, data_dir)).select(
        *MONTH_KEY, *anomalies.SCALED_FEATURES
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous months with one isolation forest per market and return the saved rows, including z-scores."""
    store = detection.detect_series_anomalies(
        _read_repartitioned_series(spark, data_dir),
        create_scratch_folder(spark, "anomalies"),
    )
    return store.read(detection.SCORED_MONTHS).drop("mean_growth")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flagged months with their direction and known cause for risk review, ordered by market and month."""
    # Materialize before sorting: the sort samples its input first, which would fit every forest twice.
    return stage(
        reports.anomaly_report(
            _detect_anomalies(spark, data_dir), _read_events(spark, data_dir)
        )
    ).orderBy(MONTH_KEY)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's analysed, flagged and normal months, and the growth in its normal months."""
    return reports.anomaly_summary(_detect_anomalies(spark, data_dir))


def anomaly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly chart data: volume, growth, mean growth, bar classes and labels."""
    return reports.anomaly_chart_series(_detect_anomalies(spark, data_dir, "volume_mn"))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of each of the five features for every month flagged by the isolation forest."""
    return anomalies.explain_anomalies(
        anomalies.anomaly_features(_read_repartitioned_series(spark, data_dir))
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the z-score and isolation forest detectors for each month, alongside known events."""
    return reports.detector_agreement(
        _read_repartitioned_series(spark, data_dir), _read_events(spark, data_dir)
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single isolation forest on the months of all markets and return its saved node table."""
    store = models.train_month_forest(
        standardize_features(spark, data_dir), create_scratch_folder(spark, "forest")
    )
    return store.read(models.MONTH_FOREST)


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the all-market isolation forest, score every month, and flag the most anomalous 15 percent."""
    scaled_df = stage(standardize_features(spark, data_dir))
    model_dir = create_scratch_folder(spark, "forest")
    models.train_month_forest(scaled_df, model_dir)
    return models.score_months(scaled_df, model_dir)


def contamination_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 15 percent of each market's months that are farthest from its feature centroid."""
    return anomalies.contamination_flag(
        anomalies.distance_scores(anomaly_features(spark, data_dir)), margin=MARGIN
    )


def approx_contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance score threshold for the top 15 percent of all months, per financial year."""
    return anomalies.approx_contamination_threshold(
        anomalies.distance_scores(anomaly_features(spark, data_dir))
    )


def unexplained_anomaly_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten markets with the most extreme growth for each month without a known event."""
    return reports.unexplained_anomaly_queue(
        _compute_zscores(spark, data_dir), _read_events(spark, data_dir)
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical growth for each period of the financial year, with and without a known event."""
    return reports.seasonal_profile(
        _compute_zscores(spark, data_dir), _read_events(spark, data_dir)
    )


def iterative_zscore_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outlier months iteratively, so that one extreme error cannot mask the others."""
    return robust.iterative_zscore_trim(_read_series(spark, data_dir))


def seasonal_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's growth into year, seasonal and residual components."""
    return robust.seasonal_median_polish(_read_series(spark, data_dir))


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_metrics(read_feed(spark, data_dir, "monthly_figures"))


def _read_repartitioned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_metrics(read_feed_repartitioned(spark, data_dir, "monthly_figures"))


def _detect_anomalies(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    features_df = anomalies.anomaly_features(
        _read_repartitioned_series(spark, data_dir)
    )
    return anomalies.detect_anomalies(
        features_df.select(*MONTH_KEY, *anomalies.FEATURES, *passthrough_cols)
    )


def _compute_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscore_anomalies(_read_series(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "known_events")
