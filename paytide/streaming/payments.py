"""Streaming job that aggregates payments into month-to-date totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, row_number
from pyspark.sql.streaming import StreamingQuery

from paytide.operators.payments import ROLLUP_KEY, with_report_month
from paytide.session import cached
from paytide.sources.store import Transaction
from paytide.streaming.runner import start_stream

LIVE_ROLLUP = "live_monthly_rollup"

_MEASURES = ("txn_count", "amount_rs", "banks_live")


def roll_up_payments(
    payments: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_monthly_rollup``, deduplicating payments that are delivered more than once.

    Spark's state store tracks the first and last batch timestamp for each payment, and for each
    bank within a month. If the two are equal, the record is new and is added to the totals.
    Unlike ``dropDuplicates``, this uses partial aggregation before the shuffle, so a heavily
    duplicated payment or a dominant bank does not cause data skew.
    """
    unpivot_expr = "stack(2, payment_id, amount_rs, NULL, NULL, NULL, bank_code)"
    unpivoted_df = with_report_month(payments).select(
        *ROLLUP_KEY, expr(unpivot_expr).alias("payment_id", "amount_rs", "bank_code")
    )
    timestamped_df = unpivoted_df.withColumn("batch_time", current_timestamp())
    deduplicated_df = timestamped_df.groupBy(*unpivoted_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        batch_totals = (
            batch_df.filter("is_new")
            .groupBy(*ROLLUP_KEY)
            .agg(
                count("payment_id").alias("txn_count"),
                F.sum("amount_rs").alias("amount_rs"),
                count("bank_code").alias("banks_live"),
            )
        )
        with cached(batch_totals) as cached_totals:
            transaction.merge(
                LIVE_ROLLUP, cached_totals, ROLLUP_KEY, _sum_totals, sliced=True
            )

    return start_stream(
        deduplicated_df, location, process_batch, interval, output_mode="update"
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    """Sum the existing and new row per key. A window reuses the write's sort, whereas an aggregate needs extra memory."""
    key_window = Window.partitionBy(*totals.drop(*_MEASURES).columns).orderBy(
        "txn_count"
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_columns = {
        name: F.sum(name).over(unbounded_window).cast(dtype)
        for name, dtype in totals.select(*_MEASURES).dtypes
    }
    summed_df = totals.withColumns(
        {**sum_columns, "position": row_number().over(key_window)}
    )
    return summed_df.filter("position = 1").drop("position")
