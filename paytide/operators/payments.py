"""Monthly and daily aggregations of raw payments.

Payments are shuffled once, for deduplication, and the payment id distributes that shuffle evenly.
Every later step uses partial aggregation before its shuffle, so skew in market, system or bank
adds no cost, and window functions only run on aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from paytide.functions.fiscal import fiscal_year_label, truncate_to_month
from paytide.functions.labels import Z_THRESHOLD, zscore_flag
from paytide.functions.numeric import (
    CRORE,
    MILLION,
    percent_of,
    round_measure,
    safe_ratio,
)
from paytide.functions.systems import SYSTEM_NAMES, is_tracked_system
from paytide.operators.series import (
    series_window,
    descending_rank,
    fiscal_cumulative,
    rank_in_fiscal_year,
    with_growth,
)
from paytide.operators.zscores import MARGIN

ROLLUP_KEY = ("market_id", "report_month", "payment_system")
PAYMENT_FEATURES = ("amount_rs", "hour_of_day", "delay_seconds")

# 2^14 registers give a standard error of about 0.8% in at most 8 KB per sketch.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
_TICKET_QUANTILES = {"p10_rs": 0.1, "p50_rs": 0.5, "p90_rs": 0.9, "p99_rs": 0.99}


def with_report_month(payments: DataFrame) -> DataFrame:
    """Drop payments with a null ``paid_at`` and derive ``report_month`` from it, regardless of arrival time."""
    return payments.filter(isnotnull("paid_at")).withColumn(
        "report_month", truncate_to_month(col("paid_at"))
    )


def deduplicate_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct id and ``columns`` of timestamped payments. Only these columns are shuffled."""
    return with_report_month(payments).select("payment_id", *columns).distinct()


def payments_missing_timestamp(payments: DataFrame) -> DataFrame:
    """Return the distinct payments with a null ``paid_at``, tagged with a reject reason."""
    return (
        payments.filter(isnull("paid_at"))
        .distinct()
        .withColumn("reject_reason", lit("no_payment_time"))
    )


def rollup_transactions(payments: DataFrame) -> DataFrame:
    """Aggregate count, amount and live banks per market, month and system, adding totals in millions and crores."""
    bank_totals = _aggregate_totals(
        deduplicate_payments(payments, *ROLLUP_KEY, "bank_code", "amount_rs"),
        *ROLLUP_KEY,
        "bank_code",
    )
    return (
        bank_totals.groupBy(*ROLLUP_KEY)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("amount_rs").cast("decimal(24,2)").alias("amount_rs"),
            count("bank_code").alias("banks_live"),
        )
        .withColumns(
            {
                "volume_mn": col("txn_count") / MILLION,
                "value_cr": col("amount_rs").cast("double") / CRORE,
            }
        )
    )


def transaction_growth_timeline(
    payments: DataFrame, system_name: str = "UPI"
) -> DataFrame:
    """Compute each market's monthly growth metrics for one system from raw payments."""
    monthly_totals = rollup_transactions(
        payments.filter(col("payment_system") == system_name)
    )
    series = with_growth(monthly_totals, volume="txn_count", value="amount_rs")
    return series.withColumn(
        "financial_year", fiscal_year_label(col("report_month"))
    ).select(
        "market_id",
        "report_month",
        "financial_year",
        "txn_count",
        "amount_rs",
        "banks_live",
        "volume_mom_pct",
        "value_mom_pct",
        round_measure(safe_ratio(col("amount_rs"), col("txn_count"))).alias(
            "avg_txn_value_rs"
        ),
        "volume_yoy_pct",
        fiscal_cumulative("txn_count").alias("fy_cumulative_count"),
        rank_in_fiscal_year("txn_count").alias("volume_rank_in_fy"),
    )


def transaction_market_share(payments: DataFrame) -> DataFrame:
    """Compute each system's national share and rank by count and value, with six rows per month that has payments."""
    tracked_payments = payments.filter(is_tracked_system(col("payment_system")))
    group_cols = ["report_month", "payment_system"]
    totals = _aggregate_totals(
        deduplicate_payments(tracked_payments, *group_cols, "amount_rs"), *group_cols
    )
    totals_by_system = map_from_entries(
        collect_list(struct("payment_system", struct("txn_count", "amount_rs")))
    )
    system_totals = try_element_at("by_system", "payment_system")
    zero_filled = (
        totals.groupBy("report_month")
        .agg(totals_by_system.alias("by_system"))
        .withColumn("payment_system", explode(lit(list(SYSTEM_NAMES))))
        .select(
            *group_cols,
            *(
                coalesce(system_totals[name], lit(0)).alias(name)
                for name in ("txn_count", "amount_rs")
            ),
        )
    )
    month_window = Window.partitionBy("report_month")
    return zero_filled.withColumns(
        {
            "share_of_volume_pct": percent_of(
                col("txn_count"), F.sum("txn_count").over(month_window)
            ),
            "share_of_value_pct": percent_of(
                col("amount_rs"), F.sum("amount_rs").over(month_window)
            ),
            "volume_rank": descending_rank("txn_count", ["report_month"]),
            "value_rank": descending_rank("amount_rs", ["report_month"]),
        }
    )


def bank_league_table(payments: DataFrame, system_name: str = "UPI") -> DataFrame:
    """Compute each bank's monthly count, amount, share, rank and previous month's rank in one system."""
    system_payments = payments.filter(
        (col("payment_system") == system_name) & isnotnull("bank_code")
    )
    group_cols = ["report_month", "bank_code"]
    month_total = F.sum("txn_count").over(Window.partitionBy("report_month"))
    ranked = _aggregate_totals(
        deduplicate_payments(system_payments, *group_cols, "amount_rs"), *group_cols
    ).withColumns(
        {
            "share_of_volume_pct": percent_of(col("txn_count"), month_total),
            "volume_rank": descending_rank("txn_count", ["report_month"]),
        }
    )
    bank_window = series_window(["bank_code"])
    is_consecutive_month = add_months(lag("report_month").over(bank_window), 1) == col(
        "report_month"
    )
    return ranked.withColumn(
        "previous_rank",
        when(is_consecutive_month, lag("volume_rank").over(bank_window)),
    )


def daily_volume_anomalies(
    payments: DataFrame, baseline_days: int = 28, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag each market's anomalous daily counts by z-score against a trailing baseline, zero-filling missing days."""
    paid_on = col("paid_on")
    txn_count = col("txn_count")
    market_window = Window.partitionBy("market_id").orderBy(paid_on)
    daily_counts = (
        deduplicate_payments(
            payments, "market_id", col("paid_at").cast("date").alias("paid_on")
        )
        .groupBy("market_id", paid_on)
        .agg(count("*").alias("txn_count"))
    )
    zero_filled = (
        daily_counts.withColumn(
            "gap",
            coalesce(datediff(lead(paid_on).over(market_window), paid_on) - 1, lit(0)),
        )
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            "market_id",
            date_add(paid_on, "step").alias("paid_on"),
            when(col("step") == 0, txn_count).otherwise(0).alias("txn_count"),
        )
    )
    baseline_window = market_window.rowsBetween(-baseline_days, -1)
    has_baseline = row_number().over(market_window) > baseline_days
    return (
        zero_filled.withColumns(
            {
                "baseline_mean": when(
                    has_baseline, avg(txn_count).over(baseline_window)
                ),
                "baseline_stddev": when(
                    has_baseline, stddev_samp(txn_count).over(baseline_window)
                ),
            }
        )
        .withColumn(
            "z_score",
            safe_ratio(txn_count - col("baseline_mean"), col("baseline_stddev")),
        )
        .withColumn("anomaly_flag", zscore_flag(col("z_score"), threshold + MARGIN))
    )


def late_payment_impact(payments: DataFrame) -> DataFrame:
    """Measure how much records arriving after month end restate each market's monthly totals."""
    is_late = truncate_to_month(col("received_at")) > col("report_month")
    on_time_count = count_if(~is_late)
    late_count = count_if(is_late)
    return (
        deduplicate_payments(
            payments, "market_id", "report_month", "received_at", "amount_rs"
        )
        .groupBy("market_id", "report_month")
        .agg(
            on_time_count.alias("on_time_count"),
            late_count.alias("late_count"),
            coalesce(F.sum(when(is_late, col("amount_rs"))), lit(0)).alias(
                "late_amount_rs"
            ),
            percent_of(late_count, on_time_count).alias("restatement_pct"),
            F.max("received_at").alias("complete_at"),
        )
    )


def participant_sketches(payments: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the payers and banks per system and month.

    Duplicates do not affect a sketch, so the raw payments are never shuffled.
    """
    # Hash bank codes first: sketches skip empty strings, which count as a valid code here.
    bank_hash = when(isnotnull("bank_code"), xxhash64("bank_code"))
    return (
        with_report_month(payments)
        .groupBy("payment_system", "report_month")
        .agg(
            hll_sketch_agg("payer_id", _SKETCH_BITS).alias("payers"),
            hll_sketch_agg(bank_hash, _SKETCH_BITS).alias("banks"),
        )
    )


def active_participants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers and banks per system, by month and by financial year (null ``report_month``)."""
    year_cols = ["payment_system", "financial_year"]
    return (
        sketches.withColumn("financial_year", fiscal_year_label(col("report_month")))
        .groupingSets(
            [year_cols, [*year_cols, "report_month"]], *year_cols, "report_month"
        )
        .agg(
            hll_sketch_estimate(hll_union_agg("payers")).alias("active_payers"),
            hll_sketch_estimate(hll_union_agg("banks")).alias("banks_live"),
        )
    )


def approx_ticket_quantiles(payments: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the payment amount per system and month."""
    group_cols = ["payment_system", "report_month"]
    amount = col("amount_rs").cast("double")
    quantiles = percentile_approx(
        amount, list(_TICKET_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_payments(
            payments.filter(isnotnull("amount_rs")), *group_cols, "amount_rs"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("txn_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_TICKET_QUANTILES)),
        )
    )


def payment_features(payments: DataFrame) -> DataFrame:
    """Extract the amount, hour and reporting delay of each complete payment record, without deduplicating."""
    delay = (col("received_at") - col("paid_at")).cast("decimal(18,6)")
    return payments.dropna(subset=["paid_at", "payment_system", "amount_rs"]).select(
        "payment_id",
        "payment_system",
        "amount_rs",
        hour("paid_at").alias("hour_of_day"),
        delay.cast("double").alias("delay_seconds"),
    )


def _aggregate_totals(payments: DataFrame, *group_cols: str) -> DataFrame:
    return payments.groupBy(*group_cols).agg(
        count("*").alias("txn_count"), F.sum("amount_rs").alias("amount_rs")
    )
