"""Readers for typed input feeds, each stored in the data directory as a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from paytide.schemas import FEED_SCHEMAS
from paytide.sources.filesystem import Location

_KIB, _MIB = 2**10, 2**20
# Minimum compressed input size per task, for regular and compute-intensive workloads.
_TASK_BYTES = 512 * _KIB
_COSTLY_TASK_BYTES = 64 * _KIB
# For each compute-intensive feed, the size per core below which repartitioning is worth the shuffle.
_REPARTITION_THRESHOLD_BYTES = {
    "workbook_files": 64 * _MIB,
    "pdf_files": 64 * _MIB,
    "news_pages": 64 * _MIB,
    "csv_files": 8 * _MIB,
    "news_articles": 2 * _MIB,
    "monthly_figures": 1 * _MIB,
}
DOCUMENT_FEEDS = ("workbook_files", "news_pages")


def feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed in the data directory."""
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def scan_parquet(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read Parquet files using the feed's schema from ``schemas.FEED_SCHEMAS``."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from the data directory."""
    return scan_parquet(spark, feed_path(data_dir, feed), feed)


def has_feed(spark: SparkSession, data_dir: str, feed: str) -> bool:
    """Return whether an optional feed exists in the data directory."""
    return Location(spark, feed_path(data_dir, feed)).exists()


def scan_repartitioned(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Like ``scan_parquet``, but for compute-intensive work such as parsing or training forest models.

    Spark sizes partitions by bytes, which leaves cores idle on a small table. Small tables are
    repartitioned by their first column (an identifier or the market); large ones are not shuffled.
    """
    df = scan_parquet(spark, path, feed)
    size_bytes = Location(spark, path).size()
    num_partitions = estimate_parallelism(spark, size_bytes, costly=True)
    is_small = size_bytes < num_partitions * _REPARTITION_THRESHOLD_BYTES[feed]
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and is_small
        else df
    )


def read_feed_repartitioned(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from the data directory using ``scan_repartitioned``."""
    return scan_repartitioned(spark, feed_path(data_dir, feed), feed)


def estimate_parallelism(spark: SparkSession, size_bytes: int, costly: bool) -> int:
    """Estimate how many cores to use for ``size_bytes`` of Parquet input."""
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            size_bytes // (_COSTLY_TASK_BYTES if costly else _TASK_BYTES),
        ),
    )
