"""Window metrics over monthly time series.

A series is the set of rows that share ``keys``, one per ``report_month``; ``keys=()`` treats the whole
DataFrame as one series. Series length is bounded by the number of months, so each window partition
fits in a single task regardless of skew in the underlying payments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    last,
    rank,
)

from paytide.functions.fiscal import APRIL, fiscal_year_label
from paytide.functions.numeric import (
    average_ticket_size,
    to_hundredths,
    percent_change,
    round_half_away,
    round_measure,
)

Keys = Sequence[str]

MARKET_KEY: Keys = ("market_id",)
MONTH_KEY = ["market_id", "report_month"]
FIGURE_COLUMNS = ("banks_live", "volume_mn", "value_cr")
GROWTH_COLUMNS = ("volume_mom_pct", "value_mom_pct", "volume_yoy_pct")
METRIC_COLUMNS = (
    "volume_mom_pct",
    "value_mom_pct",
    "avg_txn_value_rs",
    "volume_yoy_pct",
)


def series_window(keys: Keys) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``report_month``."""
    return Window.partitionBy(*keys).orderBy("report_month")


def repartition_by_market_range(df: DataFrame) -> DataFrame:
    """Range-partition by market, for output that is sorted by market.

    This single shuffle is reused by every per-market window and aggregation, and by the final sort.
    """
    return df.repartitionByRange(*MARKET_KEY)


def lag_non_null(column: Column, keys: Keys, rows_back: int = 1) -> Column:
    """Return the last non-null value at least ``rows_back`` rows earlier in the series."""
    preceding_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, -rows_back
    )
    return last(column, ignorenulls=True).over(preceding_window)


def with_growth(
    series: DataFrame,
    keys: Keys = MARKET_KEY,
    volume: str = "volume_mn",
    value: str = "value_cr",
) -> DataFrame:
    """Add rounded month-over-month and year-over-year growth.

    Lags count rows rather than calendar months, so a missing month shifts the comparison. Nulls are
    forward-filled: volumes 100, null, 110 give growth of null, 0, 10.
    """
    lag_cols = {
        "_volume_before": lag_non_null(col(volume), keys),
        "_value_before": lag_non_null(col(value), keys),
        "_volume_year_ago": lag_non_null(col(volume), keys, rows_back=12),
    }
    filled_volume = coalesce(volume, "_volume_before")
    filled_value = coalesce(value, "_value_before")
    growth_cols = {
        "volume_mom_pct": percent_change(filled_volume, col("_volume_before")),
        "value_mom_pct": percent_change(filled_value, col("_value_before")),
        "volume_yoy_pct": percent_change(filled_volume, col("_volume_year_ago")),
    }
    rounded_cols = {name: round_measure(change) for name, change in growth_cols.items()}
    return series.withColumns(lag_cols).withColumns(rounded_cols).drop(*lag_cols)


def series_metrics(
    figures: DataFrame, keys: Keys = MARKET_KEY, first_month: int = APRIL
) -> DataFrame:
    """Add or replace growth, average ticket size, and the financial year that begins in ``first_month``."""
    figures = figures.drop(*METRIC_COLUMNS, "financial_year")
    avg_ticket_size = round_measure(
        average_ticket_size(col("value_cr"), col("volume_mn"))
    )
    return with_growth(figures, keys).select(
        *figures.columns,
        "volume_mom_pct",
        "value_mom_pct",
        avg_ticket_size.alias("avg_txn_value_rs"),
        "volume_yoy_pct",
        fiscal_year_label(col("report_month"), first_month).alias("financial_year"),
    )


def fiscal_cumulative(column: str, keys: Keys = MARKET_KEY) -> Column:
    """Return a running total that resets each ``financial_year``."""
    ytd_window = series_window([*keys, "financial_year"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return F.sum(column).over(ytd_window)


def descending_rank(
    column: str, partition_keys: Keys, nulls_first: bool = True
) -> Column:
    """Rank by ``column`` in descending order; ties share a rank and leave gaps.

    Nulls rank first by default so that missing data is easy to spot.
    """
    order_by = desc_nulls_first(column) if nulls_first else desc_nulls_last(column)
    return rank().over(Window.partitionBy(*partition_keys).orderBy(order_by))


def rank_in_fiscal_year(
    column: str, keys: Keys = MARKET_KEY, nulls_first: bool = True
) -> Column:
    """Rank a series' months within their ``financial_year``."""
    return descending_rank(column, [*keys, "financial_year"], nulls_first)


def with_rolling_average(
    series: DataFrame,
    output_col: str,
    input_col: str,
    window_size: int,
    keys: Keys = MARKET_KEY,
) -> DataFrame:
    """Add the exact trailing mean of a column with two decimal places, rounded half away from zero."""
    mean = avg(to_hundredths(col(input_col))).over(
        series_window(keys).rowsBetween(1 - window_size, 0)
    )
    return series.withColumn(output_col, mean).withColumn(
        output_col, round_half_away(col(output_col))
    )
