"""Export each PDF report table to its own CSV file, with its headers as columns.

Each table has a different schema, so Spark's writer cannot be used. Spark builds the records, each
task writes the files for its tables directly, and a file index is published with the export.
"""

import csv
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    left,
    lit,
    md5,
    posexplode,
    regexp_replace,
    right,
    to_json,
)

from paytide.operators.report_tables import select_usable_tables, to_wide_records
from paytide.sources.csv_files import stream_records
from paytide.sources.filesystem import Location, create_in_task, task_filesystem
from paytide.sources.formats import read_files
from paytide.sources.store import Snapshot, Store

TABLE_FILES = "table_files"
TABLE_INDEX = "table_index"


def export_wide_tables(tables: DataFrame, output: str) -> Store:
    """Publish one file per usable table, plus an index of ``source_file``, ``table_name`` and ``file_path``."""
    digest = md5(to_json(array("source_file", "table_name")))
    sanitized_name = right(regexp_replace("table_name", "[^a-z0-9_-]", "_"), lit(80))
    # The digest prevents file name collisions and distributes the files across subdirectories.
    path = concat(
        left(digest, lit(2)), lit("/"), digest, lit("-"), sanitized_name, lit(".csv")
    )
    files_df = to_wide_records(select_usable_tables(tables)).withColumn(
        "file_path", path
    )
    store = Store(tables.sparkSession, output)
    with store.revise() as txn:
        write_partition = partial(
            _write_tables,
            address=Location(store.spark, txn.new_folder(TABLE_FILES)).qualified(),
        )
        txn.replace(
            TABLE_INDEX,
            files_df.mapInArrow(write_partition, files_df.drop("records").schema),
        )
    return store


def read_wide_table(snapshot: Snapshot, source_file: str, table_name: str) -> DataFrame:
    """Read one exported table with a string column per header.

    Spark disambiguates empty and duplicate headers with a numeric suffix.
    """
    is_requested_table = (col("source_file") == source_file) & (
        col("table_name") == table_name
    )
    entry = snapshot.read(TABLE_INDEX).filter(is_requested_table).first()
    if entry is None:
        raise LookupError(f"{source_file} has no exported table {table_name}.")
    [export_dir] = snapshot.paths(TABLE_FILES)
    return read_files(snapshot.spark, [f"{export_dir}/{entry.file_path}"], "csv", None)


def read_wide_records(snapshot: Snapshot) -> DataFrame:
    """Read all exported files as one row of ``fields`` per CSV record. The header has ``row_no`` 0."""
    [export_dir] = snapshot.paths(TABLE_FILES)
    index_df = snapshot.read(TABLE_INDEX).repartition(
        snapshot.spark.sparkContext.defaultParallelism, "file_path"
    )
    read_partition = partial(
        _read_tables, address=Location(snapshot.spark, export_dir).qualified()
    )
    tables_df = index_df.mapInArrow(
        read_partition,
        "source_file string, table_name string, records array<array<string>>",
    )
    return tables_df.select(
        "source_file", "table_name", posexplode("records").alias("row_no", "fields")
    )


def _write_tables(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(address)
    for batch in batches:
        for path, records in zip(batch["file_path"], batch["records"]):
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
                records.as_py()
            )
            with create_in_task(filesystem, f"{root}/{path}") as stream:
                stream.write(buffer.getvalue().encode())
        yield batch.drop_columns("records")


def _read_tables(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(address)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        records = [
            fields
            for _, fields in stream_records(
                filesystem, f"{root}/{entry.pop('file_path')}"
            )
        ]
        yield pa.RecordBatch.from_pylist([{**entry, "records": records}])
