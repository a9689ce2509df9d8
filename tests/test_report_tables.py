"""Tests for exporting tables extracted from PDF reports."""

from paytide.jobs.report_tables import (
    FILES_WITHOUT_TABLES,
    export_tables,
    read_exported_cells,
)
from paytide.jobs.wide_tables import (
    export_wide_tables,
    read_wide_records,
    read_wide_table,
)
from tests.support.builders import feed
from tests.support.compare import assert_same_rows, get_physical_plan


def test_reading_exported_table_by_name_prunes_shards(spark, tmp_path):
    tables = [
        ("Q1 Report.pdf", "primary", 1, 0, [["only a header"]]),
        ("Q1 Report.pdf", "fallback", None, 3, [["\ufdd0", None], ['a\ufdd1"b,']]),
        ("other.pdf", "primary", 1, 0, [["b"], ["2"]]),
        ("barren.pdf", "primary", 1, 0, None),
    ]
    store = export_tables(feed(spark, "report_tables", tables), str(tmp_path))

    cells_df = read_exported_cells(store, "q1_report_table_0")
    metadata = ("Q1 Report.pdf", "q1_report_table_0", None, 3)
    assert_same_rows(
        cells_df,
        [(*metadata, 1, 0, "\ufdd0", 'a\ufdd1"b,'), (*metadata, 1, 1, None, None)],
    )
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(cells_df)
    assert_same_rows(store.read(FILES_WITHOUT_TABLES), [("barren.pdf", 1)])

    rerun_store = export_tables(feed(spark, "report_tables", tables[2:]), str(tmp_path))
    assert_same_rows(
        read_exported_cells(rerun_store).select("table_name"), [("other_table_0",)]
    )


def test_wide_export_preserves_each_table_schema(spark, tmp_path):
    text = ' "a",\r\n\ufdd0\ufdd1\0₹ '
    tables = [
        ("A b.pdf", "primary", 2, 1, [["Bank", "Value"], [text], None, ["x", None]]),
        ("a_b.pdf", "fallback", None, 4, [["\ufeff", ""], ["1", "2", "3"]]),
        ("../_c.pdf", "primary", None, 0, [[], ["y"]]),
    ]
    store = export_wide_tables(feed(spark, "report_tables", tables * 2), str(tmp_path))
    assert_same_rows(
        read_wide_records(store),
        [
            (
                "A b.pdf",
                "a_b_table_0",
                0,
                ["Bank", "Value", "_source_file", "_page_number", "_table_index"],
            ),
            ("A b.pdf", "a_b_table_0", 1, [text, "", "A b.pdf", "2", "1"]),
            ("A b.pdf", "a_b_table_0", 2, ["", "", "A b.pdf", "2", "1"]),
            ("A b.pdf", "a_b_table_0", 3, ["x", "", "A b.pdf", "2", "1"]),
            (
                "a_b.pdf",
                "a_b_table_0",
                0,
                ["\ufeff", "", "", "_source_file", "_table_index"],
            ),
            ("a_b.pdf", "a_b_table_0", 1, ["1", "2", "3", "a_b.pdf", "4"]),
            (
                "../_c.pdf",
                "../_c_table_0",
                0,
                ["", "_source_file", "_page_number", "_table_index"],
            ),
            ("../_c.pdf", "../_c_table_0", 1, ["y", "../_c.pdf", "", "0"]),
        ],
    )
    assert_same_rows(
        read_wide_table(store, "A b.pdf", "a_b_table_0").select("Bank"),
        [(text,), ("",), ("x",)],
    )
    assert (
        read_wide_records(
            export_wide_tables(feed(spark, "report_tables", tables[2:]), str(tmp_path))
        ).count()
        == 2
    )
