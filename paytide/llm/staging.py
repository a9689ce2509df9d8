"""Shared helpers for corpus operators: materialised intermediate tables and prefix sums."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id

from paytide.session import create_scratch_folder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# These tables mostly hold text and hashes, for which dictionary encoding only adds overhead.
_ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
_SINGLE_ROW_GROUP_OPTIONS = _ZSTD_WRITE_OPTIONS | {"parquet.block.row.count.limit": 1}


def settle(frame: DataFrame, large_rows: bool = False) -> DataFrame:
    """Compute a frame once into a compact table below ``spark.checkpoint.dir``.

    The table survives lost executors, so Spark may release the shuffle files that led to it at
    once. An operator's need for disk is then that of its largest step, not of all its steps.

    Spark reads thousands of rows of a row group at once, whatever their size. Rows of megabytes
    therefore need ``large_rows``, which gives each a row group of its own.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        frame.write.options(
            **(_SINGLE_ROW_GROUP_OPTIONS if large_rows else _ZSTD_WRITE_OPTIONS)
        ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Like ``settle``, but use Spark's internal row format, which avoids per-element encoding of long numeric arrays.

    Sets a checkpoint directory if the session has none. Files in a cluster-configured directory remain
    until ``spark.cleaner.referenceTracking.cleanCheckpoints`` or a retention policy removes them.
    """
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    with setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        # A DataFrame captures this config at creation, so create a new one here to checkpoint.
        return frame.select("*").checkpoint()


def with_exclusive_prefix_sum(
    frame: DataFrame, output_col: str, amount: Column, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``amount`` over all preceding rows in ``order_by`` order.

    Rows are range-partitioned and summed within each partition, so no task sees more than one range
    and only one total per partition is collected to the driver. Ties are ordered arbitrarily.
    """
    partition_col = unique_column_name(frame, "range_no")
    partitioned_df = settle(
        frame.repartitionByRange(*order_by).withColumn(
            partition_col, spark_partition_id()
        )
    )
    totals = dict(partitioned_df.groupBy(partition_col).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[
        col(partition_col)
    ]
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.sum(amount).over(window) - amount
    ).drop(partition_col)


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_df``, using a null-safe anti join."""
    join_key = unique_column_name(documents, "unwanted_id")
    excluded_ids = settle(excluded_df.select(col("doc_id").alias(join_key)))
    return documents.join(
        excluded_ids, col("doc_id").eqNullSafe(col(join_key)), "left_anti"
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for the actions inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
