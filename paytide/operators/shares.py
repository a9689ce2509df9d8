"""Market share metrics over panel data with one row per series, month and payment system."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    make_date,
    max_by,
    min_by,
    regr_slope,
    when,
)

from paytide.functions.fiscal import (
    APRIL,
    fiscal_quarter,
    fiscal_start_year,
    fiscal_year_label,
    month_index,
)
from paytide.functions.numeric import (
    average_ticket_size,
    to_hundredths,
    percent_of,
    round_measure,
)
from paytide.functions.systems import (
    SYSTEM_NAMES,
    is_tracked_system,
    system_category,
    system_id,
)
from paytide.operators.series import MARKET_KEY, Keys

SHARE_COLUMNS = ("share_of_volume_pct", "share_of_value_pct")
_MEASURE_COLUMNS = ("volume_mn", "value_cr")


def is_share_eligible() -> Column:
    """Return whether a row has a non-null month and belongs to one of the six tracked systems."""
    return col("report_month").isNotNull() & is_tracked_system(col("payment_system"))


def with_shares(figures: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Add each row's rounded shares of the monthly totals. Shares are null for ineligible rows."""
    return figures.withColumns(_share_expressions(keys, is_share_eligible()))


def market_share(figures: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Return eligible rows with the monthly totals and their rounded shares of those totals."""
    month_window = Window.partitionBy(*keys, "report_month")
    totals = {
        f"total_{measure}": coalesce(F.sum(measure).over(month_window), lit(0))
        for measure in _MEASURE_COLUMNS
    }
    return figures.filter(is_share_eligible()).withColumns(
        totals | _share_expressions(keys, lit(True))
    )


def share_shift(panel: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Return each system's first and last volume share and its least-squares slope per calendar month."""
    share = col("share_of_volume_pct")
    month = col("report_month")
    return (
        panel.filter(share.isNotNull())
        .groupBy(*keys, "payment_system")
        .agg(
            count("*").alias("months_count"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            min_by(share, month).alias("first_share_pct"),
            max_by(share, month).alias("last_share_pct"),
            regr_slope(share, month_index(month)).alias("points_per_month"),
        )
    )


def count_value_contrast(figures: DataFrame) -> DataFrame:
    """Compute each system's share of national payment volume and value per financial year.

    The two shares differ by orders of magnitude, which the average ticket size explains. The average
    uses only rows where both volume and value are non-null.
    """
    volume = col("volume_mn")
    value = col("value_cr")
    avg_ticket_size = average_ticket_size(
        F.sum(when(volume.isNotNull(), value)), F.sum(when(value.isNotNull(), volume))
    )
    year_window = Window.partitionBy("financial_year")
    return (
        figures.filter(is_share_eligible())
        .groupBy(
            fiscal_year_label(col("report_month")).alias("financial_year"),
            "payment_system",
        )
        .agg(
            F.sum(volume).alias("volume_mn"),
            F.sum(value).alias("value_cr"),
            avg_ticket_size.alias("ticket"),
        )
        .withColumns(
            {
                "share_of_volume_pct": percent_of(
                    volume, F.sum(volume).over(year_window)
                ),
                "share_of_value_pct": percent_of(value, F.sum(value).over(year_window)),
                "avg_txn_value_rs": col("ticket"),
            }
        )
        .drop("ticket")
    )


def fiscal_subtotals(figures: DataFrame) -> DataFrame:
    """Roll up all markets by fiscal year and quarter, for all systems, each category and each system.

    A distinct market count over six grouping sets would expand every row sixfold. Instead, each of a
    year's 24 (quarter, system) pairs is assigned a bit, and each market-year is reduced to a bitmask of
    the pairs it reported. A market counts towards every subtotal whose bitmask overlaps its own.
    """
    month = col("report_month")
    system = col("payment_system")
    bit_position = fiscal_quarter(month) * len(SYSTEM_NAMES) - system_id(system)
    encoded = figures.filter(is_share_eligible()).withColumns(
        {
            "year": fiscal_start_year(month),
            "quarter": fiscal_quarter(month),
            "bit": call_function("shiftleft", lit(1), bit_position),
        }
    )
    sums = [F.sum(name).alias(name) for name in ("volume_mn", "value_cr")]
    grouping_sets = [
        [*period_keys, *system_keys]
        for period_keys in (["year"], ["year", "quarter"])
        for system_keys in (
            [],
            ["system_category"],
            ["system_category", "payment_system"],
        )
    ]
    subtotals = (
        encoded.groupBy("year", "quarter", system, "bit")
        .agg(*sums)
        .withColumn("system_category", system_category(system))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*sums, bit_or("bit").alias("covered"))
    )
    market_bitmasks = encoded.groupBy("year", "market_id").agg(
        bit_or("bit").alias("reported")
    )
    return (
        market_bitmasks.groupBy("year", "reported")
        .count()
        .join(broadcast(subtotals), "year")
        .filter("covered & reported != 0")
        .groupBy(*subtotals.columns)
        .agg(F.sum("count").alias("market_count"))
        .select(
            fiscal_year_label(make_date("year", lit(APRIL), lit(1))).alias(
                "financial_year"
            ),
            "quarter",
            "system_category",
            system.alias("system_name"),
            coalesce("volume_mn", lit(0)).cast("decimal(22,2)").alias("volume_mn"),
            coalesce("value_cr", lit(0)).cast("decimal(25,2)").alias("value_cr"),
            "market_count",
        )
    )


def _share_expressions(keys: Keys, is_eligible: Column) -> dict[str, Column]:
    def compute_share(measure: Column) -> Column:
        # Summing integer hundredths is exact for both decimal and double inputs.
        exact_total = (
            F.sum(to_hundredths(measure)).over(
                Window.partitionBy(*keys, "report_month")
            )
            / 100
        )
        return round_measure(percent_of(measure, exact_total))

    return {
        name: compute_share(when(is_eligible, col(measure)))
        for name, measure in zip(SHARE_COLUMNS, _MEASURE_COLUMNS)
    }
