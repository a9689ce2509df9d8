"""Queries on each payment system's share of volume and value."""

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import models
from paytide.operators import analyses, shares
from paytide.operators.series import MONTH_KEY, repartition_by_market_range
from paytide.session import create_scratch_folder
from paytide.sources.feeds import read_feed


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked system's share of its market's monthly volume and value."""
    return shares.market_share(_read_system_figures(spark, data_dir))


def market_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the systems by volume within each market and month."""
    shares_df = shares.market_share(
        repartition_by_market_range(_read_system_figures(spark, data_dir))
    )
    return analyses.market_share_ranking(shares_df).orderBy(*MONTH_KEY, "volume_rank")


def dominance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare UPI's volume and shares with competing systems and the retail total, ordered by market and month."""
    shares_df = shares.market_share(
        repartition_by_market_range(_read_system_figures(spark, data_dir))
    )
    return analyses.dominance_trend(shares_df).orderBy(MONTH_KEY)


def share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction and rate of change of each system's volume share in each market."""
    return shares.share_shift(
        shares.market_share(
            _read_system_figures(spark, data_dir).repartition("market_id")
        )
    )


def count_value_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's national share by count with its share by value, per financial year."""
    return shares.count_value_contrast(_read_system_figures(spark, data_dir))


def fiscal_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals by financial year, quarter, category and system."""
    return shares.fiscal_subtotals(_read_system_figures(spark, data_dir))


def cluster_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into five peer groups by their mix of payment systems."""
    store = models.find_peer_groups(
        _read_system_figures(spark, data_dir), create_scratch_folder(spark, "peers")
    )
    return store.read(models.PEER_GROUPS)


def _read_system_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "system_figures")
