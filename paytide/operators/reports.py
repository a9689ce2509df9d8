"""Risk reports and chart datasets built from anomaly-flagged months.

The known-events calendar has at most one row per month, so it is broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from paytide.functions.fiscal import fiscal_month
from paytide.functions.labels import (
    NO_KNOWN_CAUSE,
    anomaly_direction,
    growth_class,
    is_anomaly,
    month_label,
    point_label,
    signed_percent,
    zscore_flag,
)
from paytide.functions.numeric import to_hundredths, percent_of
from paytide.operators.anomalies import FEATURES, anomaly_features, detect_anomalies
from paytide.operators.percentiles import exact_percentiles
from paytide.operators.picking import top_per_group
from paytide.operators.series import MARKET_KEY, MONTH_KEY, Keys
from paytide.operators.zscores import with_zscores
from paytide.schemas import FEED_SCHEMAS
from paytide.session import literal_table, stage

# Months with an expected nationwide spike or dip, for deployments without their own events calendar.
DEFAULT_EVENTS = (
    (date(2023, 10, 1), "Festival season (Navratri/Dussehra) — expected spike"),
    (date(2023, 11, 1), "Post-Diwali correction — expected dip"),
    (date(2024, 3, 1), "FY-end surge — expected spike"),
    (date(2024, 10, 1), "Festival season (Navratri/Dussehra) — expected spike"),
    (date(2024, 11, 1), "Post-Diwali correction — expected dip"),
    (date(2025, 2, 1), "Short month (Feb, 28 days) — expected dip"),
    (date(2025, 3, 1), "FY-end surge — expected spike"),
)


def default_events(spark: SparkSession) -> DataFrame:
    """Return the built-in events calendar with the ``known_events`` feed schema."""
    return literal_table(spark, DEFAULT_EVENTS, FEED_SCHEMAS["known_events"])


def annotate_known_events(
    df: DataFrame, events: DataFrame, default: str | None = None
) -> DataFrame:
    """Left join each month's event ``context``, using ``default`` for months without an event."""
    annotated = df.join(broadcast(events), "report_month", "left")
    return annotated.select(
        *df.columns, coalesce("context", lit(default)).alias("context")
    )


def with_direction_and_cause(flagged: DataFrame, events: DataFrame) -> DataFrame:
    """Add each month's growth ``direction`` and a non-null ``context``."""
    with_direction = flagged.withColumn(
        "direction", anomaly_direction(col("volume_mom_pct"))
    )
    return annotate_known_events(with_direction, events, NO_KNOWN_CAUSE)


def anomaly_report(
    scored: DataFrame, events: DataFrame, keys: Keys = MARKET_KEY
) -> DataFrame:
    """Return anomalous months with their direction, known cause and formatted growth."""
    return with_direction_and_cause(scored.filter(is_anomaly()), events).select(
        *keys,
        "report_month",
        month_label(col("report_month")).alias("month_label"),
        "direction",
        "context",
        signed_percent(col("volume_mom_pct")).alias("volume_mom_text"),
        signed_percent(col("value_mom_pct")).alias("value_mom_text"),
        signed_percent(col("vol_val_divergence")).alias("divergence_text"),
        "z_score",
    )


def anomaly_summary(scored: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Count total, anomalous and normal months per series, with growth statistics for normal months."""
    normal_growth = when(~is_anomaly(), col("volume_mom_pct"))
    return scored.groupBy(*keys).agg(
        count("*").alias("months_analysed"),
        count_if(is_anomaly()).alias("anomaly_months"),
        count_if(~is_anomaly()).alias("normal_months"),
        (avg(to_hundredths(normal_growth)) / 100).alias("normal_avg_growth"),
        F.max(normal_growth).alias("normal_max_growth"),
        F.min(normal_growth).alias("normal_min_growth"),
    )


def anomaly_chart_series(scored: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Select chart data: volume, growth and its class, z-score, mean growth and anomaly labels."""
    month = col("report_month")
    growth = col("volume_mom_pct")
    return scored.select(
        *keys,
        month,
        "volume_mn",
        growth,
        "z_score",
        "mean_growth",
        growth_class(col("anomaly_flag"), growth).alias("growth_class"),
        when(is_anomaly(), point_label(month, col("z_score"))).alias("point_label"),
    )


def detector_agreement(series: DataFrame, events: DataFrame) -> DataFrame:
    """Count the markets flagged by the forest and z-score detectors per month, with their agreement rate.

    The z-score flag is passed through the forest detector to avoid joining the two results.
    """
    flagged = with_zscores(series).withColumn(
        "zscore_flag", zscore_flag(col("z_hundredths") / 100)
    )
    features = anomaly_features(flagged, keep=["zscore_flag"]).select(
        *MONTH_KEY, *FEATURES, "zscore_flag"
    )
    is_forest_anomaly = is_anomaly()
    is_zscore_anomaly = is_anomaly("zscore_flag")
    monthly_counts = (
        detect_anomalies(features)
        .groupBy("report_month")
        .agg(
            count("*").alias("market_count"),
            count_if(is_zscore_anomaly).alias("zscore_flagged"),
            count_if(is_forest_anomaly).alias("forest_flagged"),
            count_if(is_forest_anomaly & is_zscore_anomaly).alias("both_flagged"),
            percent_of(
                count_if(is_forest_anomaly == is_zscore_anomaly), count("*")
            ).alias("agreement_pct"),
        )
    )
    return annotate_known_events(monthly_counts, events)


def unexplained_anomaly_queue(
    zscores: DataFrame, events: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top ``length`` flagged markets by absolute z-score for each month without a known event."""
    unexplained = (
        zscores.filter(is_anomaly())
        .select("report_month", "market_id", "volume_mom_pct", "z_score")
        .join(broadcast(events), "report_month", "left_anti")
    )
    order_by = [F.abs("z_score").desc(), "market_id"]
    return top_per_group(
        unexplained, ["report_month"], order_by, length, spread_by="market_id"
    ).select(
        "report_month",
        "market_id",
        col("position").alias("queue_rank"),
        "volume_mom_pct",
        "z_score",
        anomaly_direction(col("volume_mom_pct")).alias("direction"),
        col("group_size").alias("flagged_markets"),
    )


def seasonal_profile(zscores: DataFrame, events: DataFrame) -> DataFrame:
    """Compute exact growth quartiles and anomaly counts per fiscal month, with and without a known event."""
    group_keys = ["fy_month_num", "has_known_event"]
    growth = col("volume_mom_pct")
    # Growth has two decimal places, so pre-aggregating by value greatly reduces the row count.
    frequencies = stage(
        annotate_known_events(zscores, events)
        .groupBy(
            fiscal_month(col("report_month")).alias("fy_month_num"),
            isnotnull("context").alias("has_known_event"),
            growth,
        )
        .agg(count("*").alias("months"), count_if(is_anomaly()).alias("flagged"))
    )
    quartiles = {"growth_p25": 0.25, "growth_median": 0.5, "growth_p75": 0.75}
    counts = frequencies.groupBy(*group_keys).agg(
        F.sum("months").alias("row_count"),
        F.sum(when(growth > 0, col("flagged")).otherwise(0)).alias("spike_count"),
        F.sum(when(growth > 0, 0).otherwise(col("flagged"))).alias("dip_count"),
    )
    return counts.join(
        exact_percentiles(
            frequencies, "volume_mom_pct", quartiles, group_keys, weight="months"
        ),
        group_keys,
    ).select(*group_keys, "row_count", *quartiles, "spike_count", "dip_count")
