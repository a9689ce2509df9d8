"""Standard analyses of payment series and market share.

``series`` is the output of ``series_metrics`` and ``panel`` is the output of ``market_share``; either
can also be read from the warehouse. All windows and aggregations are partitioned by series, so each
analysis shuffles its input at most once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    lag,
    max_by,
    min_by,
    when,
    year,
)

from paytide.functions.fiscal import month_name
from paytide.functions.labels import Z_THRESHOLD, is_anomaly, zscore_flag
from paytide.functions.numeric import (
    exact_percent_change,
    to_hundredths,
    round_half_away,
)
from paytide.functions.systems import RETAIL, system_category
from paytide.operators.series import (
    MARKET_KEY,
    METRIC_COLUMNS,
    Keys,
    series_window,
    descending_rank,
    fiscal_cumulative,
    rank_in_fiscal_year,
    with_rolling_average,
)
from paytide.operators.shares import SHARE_COLUMNS
from paytide.operators.zscores import with_zscores


def growth_timeline(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Return monthly metrics and growth, with cumulative volume and volume rank per financial year."""
    return series.select(
        *keys,
        *_month_columns(),
        "financial_year",
        "volume_mn",
        "value_cr",
        "banks_live",
        *METRIC_COLUMNS,
        fiscal_cumulative("volume_mn", keys).alias("fy_cumulative_volume_mn"),
        rank_in_fiscal_year("volume_mn", keys).alias("volume_rank_in_fy"),
    )


def market_share_ranking(
    panel: DataFrame, keys: Keys = MARKET_KEY, nulls_first: bool = True
) -> DataFrame:
    """Return each payment system's category, metrics and shares, ranked by volume within each month."""
    return panel.select(
        *keys,
        *_month_columns(),
        col("payment_system").alias("system_name"),
        system_category(col("payment_system")).alias("system_category"),
        "volume_mn",
        "value_cr",
        *SHARE_COLUMNS,
        descending_rank("volume_mn", [*keys, "report_month"], nulls_first).alias(
            "volume_rank"
        ),
    )


def zscore_anomalies(
    series: DataFrame, keys: Keys = MARKET_KEY, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return months with non-null volume growth, flagging those whose z-score is beyond ``threshold``."""
    z_hundredths = col("z_hundredths")
    return with_zscores(series.dropna(subset="volume_mom_pct"), keys).select(
        *keys,
        *_month_columns(),
        "volume_mn",
        "volume_mom_pct",
        "avg_growth",
        "stddev_growth",
        round_half_away(z_hundredths).alias("z_score"),
        zscore_flag(z_hundredths / 100, threshold).alias("anomaly_flag"),
    )


def zscore_timeline(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Return the z-score of volume growth for every month, including months with null growth."""
    z_score = round_half_away(col("z_hundredths")).alias("z_score")
    return with_zscores(series, keys).select(
        *keys, "report_month", "volume_mn", "volume_mom_pct", z_score
    )


def fiscal_year_summary(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Aggregate totals and min/max per financial year, with growth over the series' previous available year.

    Partial years are not adjusted, and the mean ticket size is unweighted.
    """
    yearly = series.groupBy(*keys, "financial_year").agg(
        count("*").alias("months_count"),
        F.sum("volume_mn").alias("total_volume_mn"),
        F.sum("value_cr").alias("total_value_cr"),
        _exact_mean(col("volume_mn")).alias("avg_monthly_volume"),
        F.max("volume_mn").alias("peak_volume_mn"),
        F.min("volume_mn").alias("trough_volume_mn"),
        (F.max("volume_mn") - F.min("volume_mn")).alias("volume_range_mn"),
        _exact_mean(col("avg_txn_value_rs")).alias("avg_txn_value_rs"),
        F.max("banks_live").alias("max_banks_live"),
    )
    previous_volume = lag("total_volume_mn").over(
        Window.partitionBy(*keys).orderBy("financial_year")
    )
    growth = exact_percent_change(col("total_volume_mn"), col("_previous"))
    return yearly.withColumn("_previous", previous_volume).select(
        *yearly.columns, growth.alias("fyoy_volume_growth_pct")
    )


def dominance_trend(panel: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Pivot to one row per month comparing UPI with NEFT, IMPS, RTGS and the retail total (excluding cards)."""
    system = col("payment_system")

    def pivot_metric(system_name: str, metric: str) -> Column:
        return F.max(when(system == system_name, col(metric)))

    retail_volume = when(system_category(system) == RETAIL, col("volume_mn")).otherwise(
        0
    )
    monthly = panel.groupBy(*keys, "report_month").agg(
        pivot_metric("UPI", "volume_mn").alias("upi_volume_mn"),
        pivot_metric("UPI", "share_of_volume_pct").alias("upi_volume_share_pct"),
        pivot_metric("UPI", "share_of_value_pct").alias("upi_value_share_pct"),
        pivot_metric("NEFT", "volume_mn").alias("neft_volume_mn"),
        pivot_metric("IMPS", "volume_mn").alias("imps_volume_mn"),
        pivot_metric("RTGS", "value_cr").alias("rtgs_value_cr"),
        F.sum(retail_volume).alias("total_retail_volume_mn"),
    )
    return monthly.select(
        *keys, *_month_columns(), *monthly.drop(*keys, "report_month").columns
    )


def ticket_size_trend(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Return the average ticket size, its three-row rolling average and its percent change since the first month."""
    ticket_size = col("avg_txn_value_rs")
    first_ticket_size = first(ticket_size).over(
        series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    smoothed = with_rolling_average(
        series, "rolling_3m_avg_txn_value", "avg_txn_value_rs", 3, keys
    )
    return smoothed.withColumn("_first", first_ticket_size).select(
        *keys,
        "report_month",
        "financial_year",
        month_name(col("report_month")).alias("month_name"),
        ticket_size,
        "volume_mn",
        "rolling_3m_avg_txn_value",
        exact_percent_change(ticket_size, col("_first")).alias("pct_change_from_start"),
    )


def headline_kpis(series: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one row of KPIs for each market that appears in either input."""
    month = col("report_month")
    ticket_size = col("avg_txn_value_rs")
    ticket_month = when(ticket_size.isNotNull(), month)
    series_kpis = (
        with_zscores(series)
        .withColumn("anomaly_flag", zscore_flag(col("z_hundredths") / 100))
        .groupBy("market_id")
        .agg(
            count("*").alias("months_count"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            min_by(ticket_size, ticket_month).alias("first_ticket_rs"),
            max_by(ticket_size, ticket_month).alias("last_ticket_rs"),
            count_if(is_anomaly()).alias("anomaly_months"),
        )
    )

    def mean_share(system_name: str, share_column: str) -> Column:
        return _exact_mean(
            when(col("payment_system") == system_name, col(share_column))
        )

    share_kpis = panel.groupBy("market_id").agg(
        mean_share("UPI", "share_of_volume_pct").alias("upi_volume_share_pct"),
        mean_share("UPI", "share_of_value_pct").alias("upi_value_share_pct"),
        mean_share("RTGS", "share_of_volume_pct").alias("rtgs_volume_share_pct"),
        mean_share("RTGS", "share_of_value_pct").alias("rtgs_value_share_pct"),
    )
    return series_kpis.join(share_kpis, "market_id", "full").fillna(
        0, ["months_count", "anomaly_months"]
    )


def _month_columns() -> list[Column]:
    month = col("report_month")
    return [
        month,
        month_name(month).alias("month_name"),
        year(month).alias("calendar_year"),
    ]


def _exact_mean(column: Column) -> Column:
    """Average a two-decimal column as integer hundredths, so the result does not depend on row order."""
    return avg(to_hundredths(column)) / 100
