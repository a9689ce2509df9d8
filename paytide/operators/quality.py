"""Data quality checks: feed coverage, source reconciliation, unit errors and warehouse constraints."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    log10,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
)

from paytide.functions.choices import first_match
from paytide.functions.fiscal import month_index
from paytide.functions.systems import is_tracked_system
from paytide.operators.constraints import (
    References,
    RowRule,
    Unique,
    count_violations,
    fits_declared_types,
    max_length,
    not_null,
)
from paytide.operators.series import (
    GROWTH_COLUMNS,
    MARKET_KEY,
    Keys,
    series_window,
    series_metrics,
)
from paytide.operators.star import MAX_LABEL_LENGTH, dim_date
from paytide.operators.zscores import MARGIN
from paytide.schemas import WAREHOUSE_SCHEMAS


def check_constraints(
    monthly_figures: DataFrame,
    system_figures: DataFrame,
    revisions: DataFrame,
    articles: DataFrame,
) -> DataFrame:
    """Count the rows of each feed that would violate each warehouse constraint, before loading."""
    fact_schema = WAREHOUSE_SCHEMAS["fact_upi_monthly"]
    monthly_rules = [
        fits_declared_types("growth_fits", fact_schema, *GROWTH_COLUMNS),
        fits_declared_types("ticket_fits", fact_schema, "avg_txn_value_rs"),
    ]
    system_rules = [
        not_null("month_not_null", "report_month"),
        RowRule("system_known", ~is_tracked_system(col("payment_system"))),
    ]
    revision_rules = [
        not_null("month_not_null", "report_month"),
        Unique("id_unique", ["revision_id"]),
        Unique("month_unique", ["market_id", "report_month"]),
        References(
            "month_known", "report_month", dim_date(monthly_figures, system_figures)
        ),
    ]
    article_rules = [
        not_null("headline_not_null", "headline"),
        max_length("source_length", "source", MAX_LABEL_LENGTH),
    ]
    violation_counts = [
        count_violations(
            "monthly_figures", series_metrics(monthly_figures), monthly_rules
        ),
        count_violations("system_figures", system_figures, system_rules),
        count_violations("monthly_revisions", revisions, revision_rules),
        count_violations("news_articles", articles, article_rules),
    ]
    return reduce(DataFrame.union, violation_counts)


def coverage_profile(
    feed: DataFrame, dataset: str, keys: Keys = MARKET_KEY
) -> DataFrame:
    """Profile each series: row count, month range, present and missing month counts, and distinct systems."""
    month = col("report_month")
    system = (
        col("payment_system")
        if "payment_system" in feed.columns
        else lit(None).cast("string")
    )
    months_present = size(collect_set(month)).cast("bigint")
    months_spanned = month_index(F.max(month)) - month_index(F.min(month)) + 1
    profile = feed.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        months_present.alias("month_count"),
        (months_spanned - months_present).alias("missing_months"),
        sort_array(collect_set(system)).alias("systems"),
    )
    return profile.select(lit(dataset).alias("dataset"), "*")


def reconcile_sources(
    monthly_figures: DataFrame, system_figures: DataFrame, keys: Keys = MARKET_KEY
) -> DataFrame:
    """Full outer join the UPI figures of the two feeds, adding their differences and a reconciliation status."""

    def nest_measures(figures: DataFrame, struct_name: str) -> DataFrame:
        return figures.select(
            *keys, "report_month", struct("volume_mn", "value_cr").alias(struct_name)
        )

    upi_figures = system_figures.filter(
        (col("payment_system") == "UPI") & isnotnull("report_month")
    )
    monthly = col("monthly")
    systems = col("systems")
    volume_diff = systems.volume_mn - monthly.volume_mn
    value_diff = systems.value_cr - monthly.value_cr
    status = first_match(
        [
            (systems.isNull(), "only_monthly"),
            (monthly.isNull(), "only_systems"),
            ((volume_diff != 0) | (value_diff != 0), "differs"),
            (volume_diff.isNull() | value_diff.isNull(), "incomplete"),
        ],
        default="match",
    )
    return (
        nest_measures(monthly_figures, "monthly")
        .join(nest_measures(upi_figures, "systems"), [*keys, "report_month"], "full")
        .select(
            *keys,
            "report_month",
            monthly.volume_mn.alias("monthly_volume_mn"),
            systems.volume_mn.alias("systems_volume_mn"),
            volume_diff.alias("volume_diff_mn"),
            value_diff.alias("value_diff_cr"),
            status.alias("status"),
        )
    )


def unit_slip_suspects(
    figures: DataFrame, keys: Keys = MARKET_KEY, reach: int = 5, tolerance: float = 1.5
) -> DataFrame:
    """Detect figures probably reported in the wrong unit, such as lakhs instead of millions.

    The baseline is the rolling median of a positive figure and up to ``reach`` positive figures on each
    side, provided most of them share its order of magnitude. A figure is flagged if it differs from the
    baseline by a power of ten, within a factor of ``tolerance``, and ``suggested`` is the rescaled value.
    A sustained level shift is not flagged, but at either end of a series the two are indistinguishable.
    """
    reported = col("reported")
    log_values = col("levels")
    log_median = col("usual")
    rolling_window = series_window([*keys, "figure"]).rowsBetween(-reach, reach)
    log_ratio = log10(reported) - log_median
    has_stable_baseline = 2 * size(
        F.filter(log_values, lambda x: F.abs(x - log_median) < 0.5)
    ) > size(log_values)
    is_near_power_of_ten = (
        F.abs(log_ratio - col("power_of_ten")) <= math.log10(tolerance) + MARGIN
    )
    return (
        figures.unpivot(
            [*keys, "report_month"], ["volume_mn", "value_cr"], "figure", "reported"
        )
        .filter(reported > 0)
        .withColumn("reported", reported.cast("double"))
        .withColumn(
            "levels", sort_array(collect_list(log10(reported)).over(rolling_window))
        )
        .withColumn("usual", get(log_values, shiftright(size(log_values) - 1, 1)))
        .withColumn("power_of_ten", rint(log_ratio).cast("int"))
        .filter((col("power_of_ten") != 0) & is_near_power_of_ten & has_stable_baseline)
        .withColumn("suggested", reported / F.pow(10, "power_of_ten"))
        .drop("levels", "usual")
    )
