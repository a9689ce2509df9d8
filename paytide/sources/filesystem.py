"""File utilities for any filesystem Spark is configured to use: HDFS, object stores or local disk."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved through the Hadoop FileSystem API like Spark's own reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as reported by file scans."""
        return self._files.makeQualified(self._handle).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, or None if nothing matches."""
        matches = self._files.globStatus((self / pattern)._handle)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically so that readers never see a partial write. It must not already exist."""
        temp_path = self._handle.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._handle):
            raise FileExistsError(self.path)

    def replace_with(self, source: "Location") -> None:
        """Atomically replace this file by renaming ``source``, a fully written file on the same filesystem."""
        gateway = self._spark.sparkContext._gateway
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._spark._jsc.hadoopConfiguration()
        )
        file_context.rename(
            self._files.makeQualified(source._handle),
            self._files.makeQualified(self._handle),
            options,
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._files.deleteOnExit(folder._handle)
        return folder


def task_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.qualified`` URI to a PyArrow filesystem and path for use inside a task."""
    return FileSystem.from_uri(quote(address.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def create_in_task(storage: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once complete, so that task retries are safe."""
    folder, name = posixpath.split(path)
    storage.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with storage.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    storage.move(temp_path, path)
