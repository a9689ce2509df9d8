"""Queries on the growth of each market's monthly figures."""

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import models
from paytide.operators import analyses, series, shares, timelines
from paytide.operators.series import MONTH_KEY
from paytide.session import create_scratch_folder
from paytide.sources.feeds import read_feed


def series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth, average ticket size and financial year for every series."""
    return series.series_metrics(read_feed(spark, data_dir, "monthly_figures"))


def growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return figures and growth with a running total and a rank per financial year, ordered by market and month."""
    return analyses.growth_timeline(
        _read_range_partitioned_series(spark, data_dir)
    ).orderBy(MONTH_KEY)


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose growth is more than 1.5 standard deviations from their market's mean."""
    return analyses.zscore_anomalies(
        _read_range_partitioned_series(spark, data_dir)
    ).orderBy(MONTH_KEY)


def zscore_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of every month's volume growth, ordered by market and month."""
    return analyses.zscore_timeline(
        _read_range_partitioned_series(spark, data_dir)
    ).orderBy(MONTH_KEY)


def fiscal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize totals, extremes and growth per market and financial year."""
    return analyses.fiscal_year_summary(
        _read_range_partitioned_series(spark, data_dir)
    ).orderBy("market_id", "financial_year")


def ticket_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ticket size with a three-month moving average and a comparison with the first month."""
    return analyses.ticket_size_trend(
        _read_range_partitioned_series(spark, data_dir)
    ).orderBy(MONTH_KEY)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's KPIs: coverage, ticket size trend, anomalous months, and volume share versus value share."""
    system_figures_df = read_feed(spark, data_dir, "system_figures").repartition(
        "market_id"
    )
    return analyses.headline_kpis(
        series_metrics(spark, data_dir), shares.market_share(system_figures_df)
    )


def national_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all markets into one national growth timeline."""
    return timelines.national_growth_timeline(
        read_feed(spark, data_dir, "monthly_figures")
    )


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to a complete calendar to expose missing months and the growth rates they distort."""
    return timelines.calendar_growth(series_metrics(spark, data_dir))


def divergence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a market's volume and value moved in opposite directions."""
    return timelines.divergence_streaks(series_metrics(spark, data_dir))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three-month volume forecasts, based on trend and seasonality, against the latest months."""
    figures_df = read_feed(spark, data_dir, "monthly_figures")
    return models.backtest_volume_forecast(
        figures_df, create_scratch_folder(spark, "forecast")
    ).read(models.BACKTEST)


def _read_range_partitioned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_metrics(
        series.repartition_by_market_range(
            read_feed(spark, data_dir, "monthly_figures")
        )
    )
