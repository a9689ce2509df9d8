"""Write a stream to a store with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch and replays any batch that did not
finish. The store commits a batch's changes and its batch ID atomically, so replaying an already
committed batch is detected and leaves the store unchanged.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paytide.sources.store import Transaction, Store

# Late records are always accepted, so state is never evicted and must be able to spill to disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents streams that start concurrently from unsetting each other's session config.
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a transaction on the store at ``location``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running. Without one, it
    processes all available data and stops, and the next run resumes from the checkpoint.
    """
    spark = stream_df.sparkSession
    store = Store(spark, location)

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.notes.get("batch_id", -1):
            raise RuntimeError(
                f"The checkpoint in {location} is older than the tables there."
            )
        if batch_id == store.notes.get("batch_id"):
            # Stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.revise(batch_id=batch_id) as transaction:
            process_batch(batch_df, transaction)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch_idempotently)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _with_default_conf(spark, _STATE_DEFAULTS):
        return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
