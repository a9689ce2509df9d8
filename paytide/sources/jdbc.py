"""Read and write tables over JDBC, for dashboards backed by a relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paytide.sources.store import Snapshot


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table, range-partitioned on the integer column ``split_by`` if given."""
    properties = dict(properties or {})
    if split_by is not None:
        bounds_query = f'(SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}) bounds'
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=properties
        ).first()
        if lower_bound is not None:
            return spark.read.jdbc(
                url,
                table,
                split_by,
                lower_bound,
                upper_bound,
                connections,
                None,
                properties,
            )
    return spark.read.jdbc(url, table, properties=properties)


def refresh_table(
    df: DataFrame,
    url: str,
    table: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Truncate and reload a database table with batched inserts, preserving its indexes and grants."""
    writer = df.write.options(
        truncate=True, batchsize=10_000, numPartitions=connections
    )
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def mirror_store(
    store: Snapshot, url: str, properties: Mapping[str, str] | None = None
) -> None:
    """Copy every table in a store snapshot to the database table of the same name."""
    for name in store.names():
        refresh_table(store.read(name), url, name, properties=properties)
