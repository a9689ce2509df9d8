"""A versioned table store with atomic multi-table commits.

Each write goes to a new subfolder, and is committed by a small manifest under ``_versions`` that
lists the current subfolders. Readers therefore always see a consistent snapshot, and a job that
fails before committing has no visible effect. Keyed tables are hash-partitioned on the first key
column, so an update reads and rewrites only the affected partitions.

This module never deletes data: ``superseded`` lists the folders that a retention policy may expire.
Concurrent writers to the same store are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from paytide.session import cached, run_concurrently
from paytide.sources.filesystem import Location
from paytide.sources.formats import read_files, write_files

# Compact a table once appends exceed this many folders, to keep reads cheap.
MAX_FOLDERS = 32
# A keyed table starts with this many partitions, and is repartitioned when they outgrow PARTITION_BYTES.
INITIAL_PARTITIONS = 8
PARTITION_BYTES = 2**29
# A merge's input (existing plus new rows) can be twice its output, so give each task at most half a partition.
MIN_BUCKETS = 2

_PARTITION_COLUMN = "key_part"
_BUCKET_COLUMN = "key_slice"

Metrics = dict[str, Any]


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. ``folders`` maps each folder to its row count, or to its partition ID if ``hashed_by`` is set."""

    schema: dict
    file_format: str = "parquet"
    folders: dict[str, int] = field(default_factory=dict)
    hashed_by: str | None = None
    partitions: int = 0

    def partition_number(self) -> Column:
        key = col(self.hashed_by).cast(
            StructType.fromJson(self.schema)[self.hashed_by].dataType
        )
        return (
            pmod(xxhash64(key), lit(self.partitions))
            .cast("int")
            .alias(_PARTITION_COLUMN)
        )

    def partitions_of(self, keys: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in keys.select(self.partition_number())
            .distinct()
            .collect()
        }

    def in_slices(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Bucket rows by key within each table partition, so a task can merge its keys and write a single file."""
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        buckets_per_partition = max(MIN_BUCKETS, shuffle_partitions // self.partitions)
        bucket_id = col(_PARTITION_COLUMN) * buckets_per_partition + pmod(
            F.hash(*key), lit(buckets_per_partition)
        )
        bucketed = rows.select(self.partition_number(), "*").withColumn(
            _BUCKET_COLUMN, bucket_id
        )
        return bucketed.repartitionById(
            self.partitions * buckets_per_partition, _BUCKET_COLUMN
        )


class Snapshot:
    """A single version of a store's tables, with free-form metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, _TableMetadata],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.notes = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the names of the readable tables."""
        return sorted(name for name, table in self._tables.items() if table.schema)

    def paths(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        return self._absolute(self._table(name).folders)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join on all columns of ``matching``."""
        if matching is None:
            return self._scan(name)
        table = self._table(name)
        partition_ids = (
            table.partitions_of(matching)
            if table.hashed_by in matching.columns
            else None
        )
        return _filter_by_keys(self._scan(name, partition_ids), matching, "left_semi")

    def read_rejected(self, name: str) -> DataFrame:
        """Read the rows quarantined by ``replace_checked``, each with its ``reject_reason``."""
        return self.read(f"rejected_{name}").select("rejection.*")

    def with_stored(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Union ``rows`` with the existing rows that match them on ``key``."""
        return rows.union(
            self.read(name, matching=rows.select(*key).distinct()).select(*rows.columns)
        )

    def _scan(self, name: str, partitions: set[int] | None = None) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        if not table.hashed_by:
            return read_files(self.spark, self.paths(name), table.file_format, schema)
        partitioned_schema = (
            StructType(list(schema))
            .add("write", "string")
            .add(_PARTITION_COLUMN, "integer")
        )
        rows = read_files(
            self.spark,
            self.paths(name),
            "parquet",
            partitioned_schema,
            basePath=f"{self.root}/{name}",
        )
        return (
            rows
            if partitions is None
            else rows.filter(col(_PARTITION_COLUMN).isin(*partitions))
        ).select(*schema.names)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise LookupError(f"No table {name} has been published in {self.root}.")
        return self._tables[name]

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]


class Transaction(Snapshot):
    """An uncommitted version of the store. Its changes are visible only to its own reads.

    Methods that accept ``measures`` observe those aggregates during the write, without an extra pass,
    and return them by name along with the row count under ``rows``.
    """

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._tables[name] = _TableMetadata(schema.jsonValue())

    def new_folder(self, name: str) -> str:
        """Return a new folder path for the caller to write to, superseding any previous folder for ``name``."""
        self._tables[name] = _TableMetadata(
            {}, folders={f"{name}/{uuid.uuid4().hex}": 0}
        )
        return self.paths(name)[0]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        unless_empty: bool = False,
        measures: Sequence[Column] = (),
    ) -> Metrics:
        """Overwrite a table with ``rows``. With ``unless_empty``, empty input leaves an existing table unchanged."""
        folder, metrics = self._write(name, rows, file_format, partition_by, measures)
        if metrics["rows"] or not unless_empty or name not in self:
            self._tables[name] = _TableMetadata(
                rows.schema.jsonValue(), file_format, {folder: metrics["rows"]}
            )
        return metrics

    def replace_checked(
        self, name: str, validated: DataFrame, measures: Sequence[Column] = ()
    ) -> Metrics:
        """Overwrite a table and its quarantine table, ``rejected_<name>``, in one pass over ``validated``.

        Rows with a null ``rejection`` go to the main table. The rest are counted in the ``rejected``
        metric, and ``read_rejected`` returns their rejection details.
        """
        routed = validated.withColumn(
            "outcome", when(isnull("rejection"), "accepted").otherwise("rejected")
        )
        rejected_count = count("rejection").alias("rejected")
        folder, metrics = self._write(
            name, routed, "parquet", ["outcome"], [rejected_count, *measures]
        )
        metrics["rows"] -= metrics["rejected"]
        for table_name, outcome, df, row_count in (
            (name, "accepted", validated.drop("rejection"), metrics["rows"]),
            (
                f"rejected_{name}",
                "rejected",
                validated.select("rejection"),
                metrics["rejected"],
            ),
        ):
            folders = {f"{folder}/outcome={outcome}": row_count} if row_count else {}
            self._tables[table_name] = _TableMetadata(
                df.schema.jsonValue(), folders=folders
            )
        return metrics

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Above ``MAX_FOLDERS``, compact the smaller half of its folders."""
        table = self._tables.get(name, _TableMetadata(rows.schema.jsonValue()))
        folders = dict(table.folders)

        def write_folder(df: DataFrame) -> None:
            folder, metrics = self._write(name, df, table.file_format)
            if metrics["rows"]:
                folders[folder] = metrics["rows"]

        write_folder(rows)
        if len(folders) > MAX_FOLDERS:
            folders_to_compact = sorted(folders, key=folders.get)[
                : len(folders) // 2 + 1
            ]
            write_folder(
                read_files(
                    self.spark,
                    self._absolute(folders_to_compact),
                    table.file_format,
                    rows.schema,
                )
            )
            folders = {
                folder: row_count
                for folder, row_count in folders.items()
                if folder not in folders_to_compact
            }
        self._tables[name] = replace(table, folders=folders)

    def replace_keyed(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partitions: int = INITIAL_PARTITIONS,
    ) -> None:
        """Overwrite a table with ``rows``, hash-partitioned for ``upsert`` and ``merge`` by ``key``."""
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), hashed_by=key[0], partitions=partitions
        )
        self._replace_partitions(name, rows, set())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key.

        Existing rows for the keys in ``cleared`` are deleted even if ``rows`` has no replacement for them.
        """
        if name not in self:
            self.replace_keyed(name, rows, key)
            return
        with cached(rows) as updates:
            keys = (
                updates.select(*key)
                if cleared is None
                else updates.select(*key).union(cleared.select(*key))
            )
            self._update(
                name,
                keys,
                lambda existing: _filter_by_keys(
                    existing, keys, "left_anti"
                ).unionByName(updates),
            )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        sliced: bool = False,
    ) -> None:
        """Merge ``rows`` into a table. ``merge_fn`` maps each key's existing rows and any new rows to its final rows.

        With ``sliced``, ``merge_fn`` and the write share a single shuffle. There is no map-side aggregation,
        so ``rows`` should have few rows per key. The input to ``merge_fn`` may then include the partition ID as
        its first column and the bucket ID as its last, and both must be treated as part of the key.
        """

        def merge_with_existing(existing: DataFrame) -> DataFrame:
            table = self._tables[name]
            unioned = rows.union(existing.select(*rows.columns))
            return merge_fn(
                table.in_slices(unioned, key)
                if sliced and table.hashed_by in key
                else unioned
            )

        if name not in self:
            self.replace_keyed(name, merge_fn(rows), key)
        else:
            self._update(name, rows.select(*key), merge_with_existing)

    def _update(
        self, name: str, keys: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that contain ``keys`` using ``update_fn``, leaving the others unchanged."""
        table = self._tables[name]
        if table.hashed_by not in keys.columns:
            self.replace_keyed(name, update_fn(self._scan(name)), keys.columns)
        elif partition_ids := table.partitions_of(keys):
            self._replace_partitions(
                name, update_fn(self._scan(name, partition_ids)), partition_ids
            )

    def _replace_partitions(
        self, name: str, rows: DataFrame, replaced_ids: set[int]
    ) -> None:
        table = self._tables[name]
        folder = f"{name}/write={uuid.uuid4().hex}"
        location = Location(self.spark, f"{self.root}/{folder}")
        with_partition_id = rows.select("*", table.partition_number())
        if {_PARTITION_COLUMN, _BUCKET_COLUMN} <= set(rows.columns):
            partitioned = rows.drop(_BUCKET_COLUMN)
        elif rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            partitioned = with_partition_id.hint("rebalance", _PARTITION_COLUMN)
        else:
            partitioned = with_partition_id.repartition(_PARTITION_COLUMN)
        write_files(partitioned, location.path, "parquet", [_PARTITION_COLUMN])

        new_folders = {
            f"{folder}/{entry}": int(entry.partition("=")[2])
            for entry in location.names()
            if "=" in entry
        }
        unchanged_folders = {
            path: partition_id
            for path, partition_id in table.folders.items()
            if partition_id not in replaced_ids
        }
        self._tables[name] = replace(table, folders=unchanged_folders | new_folders)
        if len(new_folders) >= INITIAL_PARTITIONS and (
            size_ratio := location.size() // (len(new_folders) * PARTITION_BYTES)
        ):
            self.replace_keyed(
                name,
                self._scan(name),
                [table.hashed_by],
                4 * size_ratio * table.partitions,
            )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        measures: Sequence[Column] = (),
    ) -> tuple[str, Metrics]:
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        observed = rows.observe(observation, count("*").alias("rows"), *measures)
        write_files(observed, f"{self.root}/{folder}", file_format, partition_by)
        return folder, observation.get


class Store(Snapshot):
    """The latest committed version of the store at ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"), {}, {})
        self._versions = Location(spark, f"{self.root}/_versions")
        self.version = 0
        if manifest_name := self._versions.last_name("*.json"):
            manifest = json.loads((self._versions / manifest_name).read_text())
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    @contextmanager
    def revise(self, **notes: Any) -> Iterator[Transaction]:
        """Open a transaction, and commit it as the next version if the block exits without an error."""
        txn = Transaction(
            self.spark, self.root, dict(self._tables), {**self.notes, **notes}
        )
        yield txn
        version = self.version + 1
        tables = {name: asdict(table) for name, table in txn._tables.items()}
        (self._versions / f"{version:012}.json").create_text(
            json.dumps({"version": version, "notes": txn.notes, "tables": tables})
        )
        self.version, self.notes, self._tables = version, txn.notes, txn._tables

    def superseded(self) -> list[str]:
        """List the data folders that the latest version does not reference. Call only while no job is writing."""
        active_paths = {
            path for table in self._tables.values() for path in table.folders
        }
        active_folders = {"/".join(path.split("/")[:2]) for path in active_paths}
        unreferenced = []
        for name, table in sorted(self._tables.items()):
            for folder in self._entries(name):
                if folder not in active_folders:
                    unreferenced.append(folder)
                elif table.hashed_by:
                    unreferenced += [
                        path
                        for path in self._entries(folder)
                        if f"/{_PARTITION_COLUMN}=" in path and path not in active_paths
                    ]
        return self._absolute(unreferenced)

    def _entries(self, folder: str) -> list[str]:
        return [
            f"{folder}/{entry}"
            for entry in Location(self.spark, f"{self.root}/{folder}").names()
        ]


def publish(
    root: str, tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> Store:
    """Overwrite the given tables in a single transaction, writing them concurrently."""
    store = Store(next(iter(tables.values())).sparkSession, root)
    with store.revise() as txn:
        run_concurrently(
            store.spark,
            [
                partial(txn.replace, name, rows, file_format)
                for name, rows in tables.items()
            ],
        )
    return store


def publish_keyed(root: str, name: str, rows: DataFrame, key: Sequence[str]) -> Store:
    """Overwrite a single table, hash-partitioned for updates by ``key``."""
    store = Store(rows.sparkSession, root)
    with store.revise() as txn:
        txn.replace_keyed(name, rows, key)
    return store


def rejection(*detail_columns: str) -> Column:
    """Build the column that ``replace_checked`` routes on: a struct of ``detail_columns``, or null without a ``reject_reason``."""
    return when(isnotnull("reject_reason"), struct(*detail_columns)).alias("rejection")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    prefixed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    return rows.join(
        prefixed_keys, [equal_null(name, f"_key_{name}") for name in keys.columns], how
    )
