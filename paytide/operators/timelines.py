"""Derived views of the monthly series: national totals, gap-filled calendar growth, and streaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from paytide.functions.choices import first_match
from paytide.functions.fiscal import month_index
from paytide.functions.numeric import growth_divergence, percent_change, round_measure
from paytide.operators.series import (
    MARKET_KEY,
    METRIC_COLUMNS,
    Keys,
    series_window,
    fiscal_cumulative,
    rank_in_fiscal_year,
    series_metrics,
)


def national_growth_timeline(figures: DataFrame) -> DataFrame:
    """Compute the growth timeline for the total across all markets.

    Markets are aggregated first, so the windows process only one row per month.
    """
    national_totals = figures.groupBy("report_month").agg(
        count("*").alias("market_count"),
        F.sum("volume_mn").alias("volume_mn"),
        F.sum("value_cr").alias("value_cr"),
    )
    return series_metrics(national_totals, keys=()).select(
        "report_month",
        "financial_year",
        "market_count",
        "volume_mn",
        "value_cr",
        *METRIC_COLUMNS,
        fiscal_cumulative("volume_mn", keys=()).alias("fy_cumulative_volume_mn"),
        rank_in_fiscal_year("volume_mn", keys=()).alias("volume_rank_in_fy"),
    )


def calendar_growth(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Add rows for missing months and compute calendar-based month-over-month and year-over-year growth.

    Each row is exploded to cover the missing months after it, which avoids a join to a calendar table.
    """
    month = col("report_month")
    month_offset = col("_step")
    gap_months = (
        month_index(lead(month).over(series_window(keys))) - month_index(month) - 1
    )
    gap_filled = (
        series.withColumn("_gap", coalesce(gap_months, lit(0)))
        .withColumn("_step", explode(sequence(lit(0), "_gap")))
        .select(
            *keys,
            add_months(month, month_offset).alias("report_month"),
            (month_offset > 0).alias("is_missing"),
            when(month_offset == 0, col("volume_mn")).alias("volume_mn"),
            when(month_offset == 0, col("volume_mom_pct")).alias("row_mom_pct"),
            when(month_offset == 0, col("volume_yoy_pct")).alias("row_yoy_pct"),
        )
    )

    def compute_growth(lag_months: int) -> Column:
        lagged_volume = lag("volume_mn", lag_months).over(series_window(keys))
        return round_measure(percent_change(col("volume_mn"), lagged_volume))

    return gap_filled.select(
        *keys,
        month,
        "is_missing",
        "volume_mn",
        compute_growth(1).alias("calendar_mom_pct"),
        compute_growth(12).alias("calendar_yoy_pct"),
        "row_mom_pct",
        "row_yoy_pct",
    )


def divergence_streaks(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Find streaks of consecutive calendar months in which volume and value moved in opposite directions."""
    month = col("report_month")
    volume_growth = col("volume_mom_pct")
    value_growth = col("value_mom_pct")
    pattern = first_match(
        [
            ((volume_growth > 0) & (value_growth < 0), "volume_up_value_down"),
            ((volume_growth < 0) & (value_growth > 0), "volume_down_value_up"),
        ]
    )
    # Gaps and islands: month index minus row number is constant within a streak and changes after a gap.
    streak_id = month_index(month) - row_number().over(
        series_window([*keys, "pattern"])
    )
    return (
        series.withColumn("pattern", pattern)
        .dropna(subset="pattern")
        .withColumn("_run", streak_id)
        .groupBy(*keys, "pattern", "_run")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("months_count"),
            F.max(F.abs(growth_divergence(volume_growth, value_growth))).alias(
                "max_divergence"
            ),
        )
        .select(
            *keys,
            "first_month",
            "last_month",
            "pattern",
            "months_count",
            "max_divergence",
        )
    )
