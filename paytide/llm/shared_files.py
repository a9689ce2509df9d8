"""Read and write binary files on shared storage from Spark tasks, tracking them in a manifest.

A file appears under its final name only once it is complete, and a retried task writes the same name.
Spark commits the manifest after the last file, and readers only open files listed in it, so orphaned
files from a lost executor are never read.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paytide.sources.filesystem import Location, create_in_task, task_filesystem

_MANIFEST = "manifest.parquet"
_BUFFER_BYTES = 2**20


def new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder for executors to use. Raise if it is not empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    return location.qualified()


def create_file(folder: str, file_name: str) -> AbstractContextManager[pa.NativeFile]:
    """Open a file for writing from within a task, in a folder returned by ``new_folder``."""
    fs, path = task_filesystem(folder)
    return create_in_task(fs, f"{path}/{file_name}")


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Publish the files named in the ``file`` column by writing the manifest, and return the stored manifest."""
    files_df.write.parquet(f"{folder}/{_MANIFEST}")
    return files_df.sparkSession.read.schema(files_df.schema).parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_files(
    spark: SparkSession,
    folder: str,
    decode: Callable[[pa.NativeFile, dict], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each published file through ``decode`` with its manifest row, using roughly one task per file."""
    folder_uri = Location(spark, folder).qualified()
    manifest = spark.read.parquet(f"{folder_uri}/{_MANIFEST}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = task_filesystem(folder_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(
                f"{path}/{entry['file']}", None, _BUFFER_BYTES
            ) as stream:
                yield from decode(stream, entry)

    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


def read_exactly(stream: pa.NativeFile, size: int) -> bytes:
    """Read exactly ``size`` bytes from a stream, raising ``EOFError`` if it is truncated."""
    data = stream.read(size)
    if len(data) != size:
        raise EOFError("the file is cut short")
    return data


def read_fields(stream: pa.NativeFile, struct_format: str) -> tuple:
    """Read and unpack the next values from a stream according to a ``struct`` format string."""
    return struct.unpack(
        struct_format, read_exactly(stream, struct.calcsize(struct_format))
    )
