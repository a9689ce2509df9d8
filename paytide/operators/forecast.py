"""Short-term volume forecasts based on per-series trend and seasonality.

The model is ``log volume = trend * time + season + recent level``. Each term is a median computed
within one series, which makes the model robust to unit errors and one-off events.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    median,
    pmod,
    posexplode,
    when,
)

from paytide.functions.fiscal import month_index
from paytide.functions.numeric import safe_ratio
from paytide.operators.percentiles import exact_percentiles
from paytide.operators.series import MARKET_KEY, Keys, series_window

HORIZON = 3
MIN_HISTORY = 24

_RECENT_MONTHS = 6
# Prevents overflow when a steep trend is extrapolated across a very long gap.
_MAX_LOG_VOLUME = 700.0


def forecast_volume(
    df: DataFrame, first_month: Column, horizon: int = HORIZON, keys: Keys = MARKET_KEY
) -> DataFrame:
    """Forecast ``horizon`` months starting at the constant ``first_month``, using only earlier rows.

    Series with fewer than 24 earlier positive volumes are skipped. ``baseline_volume_mn`` is the
    latest of those volumes, which serves as the naive baseline forecast.
    """
    month = col("report_month")
    time = col("time")
    level = col("level")
    full_window = Window.partitionBy(*keys)
    ordered_window = series_window(keys)
    history = (
        df.filter((month < first_month) & (col("volume_mn") > 0))
        .withColumns(
            {
                "time": month_index(month) - month_index(first_month),
                "level": log("volume_mn"),
            }
        )
        .withColumns(
            {
                "slope": (level - lag(level, 12).over(ordered_window))
                / (time - lag(time, 12).over(ordered_window)),
                "is_recent": lead(month, _RECENT_MONTHS).over(ordered_window).isNull(),
            }
        )
        .withColumn("trend", median("slope").over(full_window))
        .withColumn("detrended", level - col("trend") * time)
        .withColumn(
            "season",
            median("detrended").over(Window.partitionBy(*keys, F.month(month))),
        )
    )

    def predict(step: int) -> Column:
        season = F.max(when(pmod(time - step, lit(12)) == 0, col("season")))
        recent_level = median(when(col("is_recent"), col("detrended") - col("season")))
        log_volume = (
            F.max("trend") * step + coalesce(season, avg("season")) + recent_level
        )
        return exp(least(log_volume, lit(_MAX_LOG_VOLUME)))

    forecasts = history.groupBy(*keys).agg(
        count("*").alias("months"),
        max_by("volume_mn", month).alias("baseline_volume_mn"),
        array(*(predict(step) for step in range(horizon))).alias("forecasts"),
    )
    return (
        forecasts.filter(col("months") >= MIN_HISTORY)
        .select("*", posexplode("forecasts").alias("step", "forecast_volume_mn"))
        .select(
            *keys,
            add_months(first_month, "step").alias("report_month"),
            (col("step") + 1).alias("horizon"),
            "baseline_volume_mn",
            "forecast_volume_mn",
        )
    )


def backtest_forecast(
    df: DataFrame, horizon: int = HORIZON, keys: Keys = MARKET_KEY
) -> DataFrame:
    """Hold out the latest ``horizon`` months, forecast them, and join the forecasts to the actuals."""
    latest_month: date | None = df.agg(F.max("report_month")).first()[0]
    first_month = add_months(lit(latest_month).cast("date"), 1 - horizon)
    actuals = df.filter(col("report_month") >= first_month).select(
        *keys, "report_month", col("volume_mn").alias("actual_volume_mn")
    )
    return (
        forecast_volume(df, first_month, horizon, keys)
        .join(actuals, [*keys, "report_month"], "left")
        .select(
            *keys,
            "report_month",
            "horizon",
            "actual_volume_mn",
            "baseline_volume_mn",
            "forecast_volume_mn",
        )
    )


def median_errors(backtest_df: DataFrame) -> DataFrame:
    """Return the median relative error per ``method`` (forecast, baseline) over rows with a positive actual."""
    actual = col("actual_volume_mn")
    errors = {
        method: safe_ratio(F.abs(col(f"{method}_volume_mn") - actual), actual)
        for method in ("forecast", "baseline")
    }
    errors_df = (
        backtest_df.filter(actual > 0)
        .withColumns(errors)
        .unpivot([], list(errors), "method", "error")
    )
    return exact_percentiles(errors_df, "error", {"median_error": 0.5}, by=["method"])
