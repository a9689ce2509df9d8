"""Tests for the output store, file formats and scratch storage."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import bit_or, current_timestamp

from paytide.session import create_scratch_folder, stage
from paytide.sources import store as store_module
from paytide.sources.jdbc import mirror_store, read_table
from paytide.sources.store import Store, publish, publish_keyed, rejection
from tests.support.builders import make_dataframe
from tests.support.compare import assert_same_rows, get_physical_plan

PAIRS_SCHEMA = "name string, number int"


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, tmp_path, file_format):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "₹🙂",
        "\ufeff",
        "null",
    ]
    tokens += ["\ufdd0", "\ufdd1", "\uffff"]
    texts = [None, *{"".join(parts) for parts in product(tokens, repeat=3)}]
    unicode_chars = [
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    ]
    Random(0).shuffle(unicode_chars)
    texts += [
        '",'.join(unicode_chars[i : i + 64]) for i in range(0, len(unicode_chars), 64)
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 1, 123456)
    rows = [
        (text, 0.1 + i * 1e9, timestamp, date(1500, 1, 1), text)
        for i, text in enumerate(texts)
    ]
    source_df = make_dataframe(
        spark,
        [*rows, (None,) * 5],
        "a string, b double, c timestamp_ntz, d date, e string",
    )

    stored_df = publish(str(tmp_path), {"texts": source_df}, file_format).read("texts")

    assert_same_rows(stored_df, source_df, tolerance=0)


def test_csv_is_utf8_with_header_and_empty_fields_for_nulls(spark, tmp_path):
    store = publish(
        str(tmp_path),
        {"pairs": make_dataframe(spark, [("₹", None)], PAIRS_SCHEMA).coalesce(1)},
        "csv",
    )
    [csv_file] = Path(store.paths("pairs")[0]).glob("*.csv")
    assert csv_file.read_text(encoding="utf-8") == "name,number\n₹,\n"


def test_failed_transaction_publishes_nothing(spark, tmp_path):
    old_df = make_dataframe(spark, [("old", 1)], PAIRS_SCHEMA)
    new_df = make_dataframe(spark, [("new", 2)], PAIRS_SCHEMA)
    store = publish(str(tmp_path), {"first": old_df, "second": old_df})

    with pytest.raises(InterruptedError), store.revise(note=1) as txn:
        txn.replace("first", new_df)
        assert_same_rows(txn.read("first"), new_df)
        raise InterruptedError

    reopened_store = Store(spark, str(tmp_path))
    assert (reopened_store.version, reopened_store.notes) == (1, {})
    assert_same_rows(reopened_store.read("first"), old_df)
    assert reopened_store.superseded() == txn.paths("first")


def test_concurrent_writer_cannot_overwrite_version(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    publish(str(tmp_path), {"pairs": make_dataframe(spark, [], PAIRS_SCHEMA)})
    with pytest.raises(FileExistsError), stale_store.revise():
        pass


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="pairs"):
        Store(spark, str(tmp_path / "nothing")).read("pairs")


def test_upsert_replaces_inserts_and_deletes_by_key(spark, tmp_path):
    initial_rows = [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)]
    store = publish(
        str(tmp_path), {"pairs": make_dataframe(spark, initial_rows, PAIRS_SCHEMA)}
    )

    with store.revise() as txn:
        txn.upsert(
            "pairs",
            make_dataframe(
                spark, [("a", 3), (None, 3), ("d", 3), ("e", 3)], PAIRS_SCHEMA
            ),
            ["name"],
        )
    with store.revise() as txn:
        delete_keys_df = make_dataframe(spark, [("b",), ("d",), ("e",)], "name string")
        txn.upsert(
            "pairs",
            make_dataframe(spark, [("d", 4), ("d", 5)], PAIRS_SCHEMA),
            ["name"],
            delete_keys_df,
        )

    reopened_store = Store(spark, str(tmp_path))
    assert_same_rows(
        reopened_store.read("pairs"),
        [("a", 3), ("c", 1), (None, 3), ("d", 4), ("d", 5)],
    )
    assert_same_rows(
        reopened_store.read("pairs", matching=delete_keys_df), [("d", 4), ("d", 5)]
    )
    assert len(reopened_store.paths("pairs")) <= store_module.INITIAL_PARTITIONS


def test_appends_compact_small_folders_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = publish(str(tmp_path), {"numbers": spark.range(100)})
    [large_folder] = store.paths("numbers")
    for number in range(100, 104):
        with store.revise() as txn:
            txn.append("numbers", spark.range(number, number + 1))

    reopened_store = Store(spark, str(tmp_path))
    assert_same_rows(reopened_store.read("numbers"), spark.range(104))
    assert reopened_store.paths("numbers")[:-1] == [large_folder]


def test_current_table_and_quarantine_are_not_superseded(spark, tmp_path):
    df = make_dataframe(
        spark, [(1, None), (2, "odd")], "number int, reject_reason string"
    )
    store = Store(spark, str(tmp_path))
    with store.revise() as txn:
        txn.replace_checked("numbers", df.select("number", rejection(*df.columns)))
    assert_same_rows(store.read("numbers"), [(1,)])
    assert_same_rows(store.read_rejected("numbers"), [(2, "odd")])
    assert store.superseded() == []


def merge_with_bit_or(store: Store, rows: list[tuple]) -> None:
    with store.revise() as txn:
        updates_df = make_dataframe(store.spark, rows, PAIRS_SCHEMA)
        txn.merge(
            "pairs",
            updates_df,
            ["name"],
            lambda df: df.groupBy("name").agg(bit_or("number").alias("number")),
        )


def test_single_key_merge_reads_and_rewrites_one_partition(spark, tmp_path):
    store = publish_keyed(
        str(tmp_path),
        "pairs",
        make_dataframe(spark, [(str(i), 1) for i in range(100)], PAIRS_SCHEMA),
        ["name"],
    )
    paths_before = set(store.paths("pairs"))
    merge_with_bit_or(store, [("7", 2)])

    assert_same_rows(
        store.read("pairs"), [(str(i), 3 if i == 7 else 1) for i in range(100)]
    )
    assert (
        len(paths_before)
        == len(store.paths("pairs"))
        == store_module.INITIAL_PARTITIONS
    )
    [replaced_path] = paths_before - set(store.paths("pairs"))
    assert store.superseded() == [replaced_path]
    plan = get_physical_plan(
        store.read("pairs", make_dataframe(spark, [("7",)], "name string"))
    )
    assert "(key_part#" in plan.split("PartitionFilters")[1]


def test_oversized_partitions_are_split(spark, tmp_path, monkeypatch):
    store = publish_keyed(
        str(tmp_path), "pairs", make_dataframe(spark, [], PAIRS_SCHEMA), ["name"]
    )
    monkeypatch.setattr(store_module, "PARTITION_BYTES", 10_000)
    rows = [(Random(i).randbytes(50).hex(), i) for i in range(1000)]
    merge_with_bit_or(store, rows)
    merge_with_bit_or(store, rows[:1])
    assert len(store.paths("pairs")) > store_module.INITIAL_PARTITIONS
    assert_same_rows(store.read("pairs"), rows)


def test_stage_materializes_rows_in_shared_folder(spark):
    staged_df = stage(
        spark.range(5).select(current_timestamp().cast("string").alias("now"))
    )
    shared_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:")).parent
    assert staged_df.collect() == staged_df.collect()
    assert all(str(shared_dir) in path for path in staged_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_jdbc_mirror_overwrites_instead_of_appending(spark, tmp_path):
    # Spark's bundled in-memory Derby database runs inside the JVM and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:mirror;create=true"
    rows = [(f"row {number}", number) for number in range(20)]
    store = publish(str(tmp_path), {"pairs": make_dataframe(spark, rows, PAIRS_SCHEMA)})

    mirror_store(store, url)
    mirror_store(store, url)

    partitioned_df = read_table(spark, url, "pairs", split_by="number", connections=4)
    assert_same_rows(partitioned_df, rows)
    assert partitioned_df.rdd.getNumPartitions() == 4
    assert_same_rows(read_table(spark, url, "pairs"), rows)
