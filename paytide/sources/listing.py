"""Distributed listing and reading of unpacked files.

Spark's file scans skip empty files and names that begin with ``_`` or ``.``. Upstream producers are
unaware of that convention, so their folders are traversed here instead and no file is skipped.
"""

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paytide.session import literal_table
from paytide.sources.filesystem import Location, task_filesystem

# A null size marks a folder that has not been listed yet.
_LISTING_SCHEMA = "file_path string, size_bytes bigint"
_ENTRY_TYPE = pa.struct({"file_path": pa.string(), "size_bytes": pa.int64()})
# Number of folder levels distributed across tasks. Deeper levels are listed recursively within each task.
_DISTRIBUTED_LISTING_LEVELS = 3


def list_files(spark: SparkSession, folder: str, subpath: str = "") -> DataFrame:
    """Recursively list files, returning ``file_path`` (relative to ``folder``) and ``size_bytes``.

    If ``subpath`` is given, only that file or subfolder is listed; a missing one returns no rows.
    """
    location = Location(spark, folder)
    if not subpath and not location.exists():
        raise FileNotFoundError(folder)
    entries = literal_table(spark, [(subpath, None)], _LISTING_SCHEMA)
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        expand_level = partial(
            _expand_folders,
            address=location.qualified(),
            recursive=level == _DISTRIBUTED_LISTING_LEVELS,
        )
        entries = entries.mapInArrow(expand_level, _LISTING_SCHEMA).repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add a binary ``content`` column, which is null for files removed since they were listed."""
    address = Location(files.sparkSession, folder).qualified()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = task_filesystem(address)
        for batch in batches:
            for row_index, path in enumerate(batch["file_path"].to_pylist()):
                try:
                    with filesystem.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as stream:
                        content = stream.read()
                except FileNotFoundError:
                    content = None
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    return files.mapInArrow(
        read_contents, StructType(list(files.schema)).add("content", "binary")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], address: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(address)
    included_types = (
        [FileType.File] if recursive else [FileType.File, FileType.Directory]
    )
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in (
            batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            file_infos = [filesystem.get_file_info(posixpath.join(root, folder))]
            if file_infos[0].type == FileType.Directory:
                file_infos = filesystem.get_file_info(
                    FileSelector(file_infos[0].path, recursive=recursive)
                )
            entries = [
                (posixpath.relpath(info.path, root), info.size)
                for info in file_infos
                if info.type in included_types
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE)).cast(
                batch.schema
            )
