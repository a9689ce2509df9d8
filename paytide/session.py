"""Spark session setup and execution helpers shared across jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer, inline, lit, struct

from paytide.sources.filesystem import Location

T = TypeVar("T")


def build_session(app_name: str = "paytide") -> SparkSession:
    """Build the SparkSession for the CLI. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application exits.

    A cluster must name that shared folder. Only a local session may leave it unset, and then
    uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return Location(spark, base_dir).new_temporary_folder(f"paytide-{label}").path


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so that it survives executor loss."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed.

    The cache is populated eagerly; otherwise concurrent actions would each compute the DataFrame.
    """
    try:
        frame.persist().select().write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def with_columns_evaluated_once(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, regardless of downstream use.

    Catalyst pushes a filter on a computed column below the projection, duplicating the expression
    for every reference. A generator blocks that predicate pushdown, even over a single value.
    """
    return frame.withColumns(columns).withColumns(
        {name: explode_outer(array(name)) for name in columns}
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few literal rows. It needs no Python worker and has a small, known size."""
    values = array(*(struct(*(lit(value) for value in row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
