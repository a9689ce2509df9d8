"""Streaming sources that read a feed from a landing folder or replay it from a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from paytide.schemas import FEED_SCHEMAS
from paytide.session import create_scratch_folder
from paytide.sources.feeds import (
    DOCUMENT_FEEDS,
    feed_path,
    read_feed,
    scan_parquet,
    estimate_parallelism,
)
from paytide.sources.filesystem import Location

# Approximate size limit for a replay micro-batch. Large feeds use extra batches to stay near it.
REPLAY_BATCH_BYTES = 2**35


def stream_feed(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the feed's declared schema."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_feed(
    spark: SparkSession, data_dir: str, feed: str, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of a stored feed in several micro-batches, to backfill a streaming job.

    A feed with enough files is streamed in place. Otherwise it is first split into smaller files
    in scratch storage, without a shuffle.
    """
    folder = feed_path(data_dir, feed)
    rows = read_feed(spark, data_dir, feed)
    size_bytes = Location(spark, folder).size()
    num_batches = max(num_batches, math.ceil(size_bytes / REPLAY_BATCH_BYTES))
    if len(rows.inputFiles()) < num_batches:
        num_files = num_batches * estimate_parallelism(
            spark, size_bytes // num_batches, feed in DOCUMENT_FEEDS
        )
        folder = f"{create_scratch_folder(spark, 'replay')}/{feed}"
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / num_files)
        ).parquet(folder)
    num_files = len(scan_parquet(spark, folder, feed).inputFiles())
    files_per_batch = (
        math.ceil(num_files / num_batches)
        if num_files >= num_batches**2
        else max(1, num_files // num_batches)
    )
    return stream_feed(spark, folder, feed, files_per_batch)
