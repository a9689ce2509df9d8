"""Publish the six standard warehouse analyses for use in a reporting tool."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from paytide.jobs.warehouse import read_panel, read_series
from paytide.operators import analyses
from paytide.session import cached, run_concurrently
from paytide.sources.store import Snapshot, Store


@dataclass(frozen=True)
class AnalysisSpec:
    """An analysis's source reader, transformation, per-market sort keys and control total expression."""

    source: Callable[..., DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    check_value: str


_MONTH_SORT_KEYS = ("report_month",)

ANALYSES = {
    "growth_timeline": AnalysisSpec(
        read_series,
        analyses.growth_timeline,
        _MONTH_SORT_KEYS,
        "fy_cumulative_volume_mn",
    ),
    "market_share_ranking": AnalysisSpec(
        read_panel,
        analyses.market_share_ranking,
        (*_MONTH_SORT_KEYS, "volume_rank"),
        "volume_rank",
    ),
    "zscore_anomalies": AnalysisSpec(
        read_series, analyses.zscore_anomalies, _MONTH_SORT_KEYS, "abs(z_score)"
    ),
    "fiscal_year_summary": AnalysisSpec(
        read_series,
        analyses.fiscal_year_summary,
        ("financial_year",),
        "fyoy_volume_growth_pct",
    ),
    "dominance_trend": AnalysisSpec(
        read_panel, analyses.dominance_trend, _MONTH_SORT_KEYS, "total_retail_volume_mn"
    ),
    "ticket_size_trend": AnalysisSpec(
        read_series,
        analyses.ticket_size_trend,
        _MONTH_SORT_KEYS,
        "rolling_3m_avg_txn_value",
    ),
}


def publish_analyses(
    spark: SparkSession, location: str, output: str, file_format: str = "parquet"
) -> Store:
    """Run all six analyses against a single warehouse version and publish the results atomically.

    Each fact table is shuffled and joined to its dimensions once, then cached for the analyses that use it.
    """
    warehouse = Store(spark, location)
    store = Store(spark, output)
    with store.revise(warehouse_version=warehouse.version) as txn:

        def write_analysis(name: str, source_df: DataFrame) -> None:
            spec = ANALYSES[name]
            txn.replace(
                name,
                spec.compute(source_df).orderBy("market_id", *spec.order),
                file_format,
            )

        def write_source_analyses(source: Callable[..., DataFrame]) -> None:
            names = [name for name, spec in ANALYSES.items() if spec.source is source]
            with cached(source(warehouse, ranged=True)) as source_df:
                run_concurrently(
                    spark, [partial(write_analysis, name, source_df) for name in names]
                )

        run_concurrently(
            spark,
            [
                partial(write_source_analyses, source)
                for source in (read_series, read_panel)
            ],
        )
    return store


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, market count and exact control total per analysis, for dashboard reconciliation."""

    def compute_totals(name: str, spec: AnalysisSpec) -> DataFrame:
        check_total = F.sum(expr(spec.check_value).cast("decimal(28,2)"))
        return snapshot.read(name).agg(
            lit(name).alias("analysis"),
            count("*").alias("row_count"),
            count_distinct("market_id").alias("market_count"),
            coalesce(check_total, lit(0)).alias("check_total"),
        )

    return reduce(
        DataFrame.union, (compute_totals(name, spec) for name, spec in ANALYSES.items())
    )
