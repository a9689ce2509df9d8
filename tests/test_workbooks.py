"""Tests for workbook decoding and the landing folder cleaning job."""

import logging
import tracemalloc
from datetime import date
from random import Random

import pytest

from paytide.jobs import cleaning
from paytide.operators.indicator_sheets import (
    IndicatorLayout,
    extract_labelled_rows,
    indicator_files,
)
from paytide.plans.catalog import sql_definitions
from paytide.plans.ingest import queries
from paytide.sources import workbooks
from paytide.sources.workbooks import parse_workbook_cells
from tests.support.builders import (
    MONTHLY_HEADER,
    make_arrow_table,
    feed,
    make_dataframe,
    make_indicator_row,
    make_raw_workbook,
    workbook,
    write_files,
)
from tests.support.compare import assert_same_rows

FILES_SCHEMA = "file_path string, market_id bigint, content binary"
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def decode(spark, content):
    return parse_workbook_cells(
        make_dataframe(spark, [("a", 1, content)], FILES_SCHEMA)
    ).drop("file_path", "market_id")


@pytest.fixture
def landing(tmp_path) -> str:
    monthly_rows = [
        ["May-2024", 10, "1,000", "₹2,00,000"],
        ["June-2024", 11, 1100, 210000],
        ["Total", None, 2100, 410000],
    ]
    indicator_rows = [
        make_indicator_row("2.6 UPI @", 30, 10),
        make_indicator_row("2.3 IMPS", 10, 30),
    ]
    return write_files(
        tmp_path / "landing 100%",
        {
            "7/a b/upi Monthly+1.xlsx": workbook(
                {"Data": [MONTHLY_HEADER, *monthly_rows]}
            ),
            "7/b/upi_Monthly.xlsx": workbook(
                {"Data": [MONTHLY_HEADER, ["June-2024", 1, 1, 1]]}
            ),
            "7/c/upi_Monthly.xlsx": b"made-up bytes that are no workbook",
            "7/notes.txt": b"ignored",
            "PSI1.xlsx": workbook(
                {"May 2024": [["Cover"]], "Data": indicator_rows}, active=1
            ),
            "PSI2.xlsx": workbook({"Sheet1": indicator_rows}),
        },
    )


def test_parses_all_cell_storage_formats(spark):
    shared_strings = "<si><t> a </t></si><si><r><t>b</t></r><r><rPr><b/></rPr><t> c</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2"/></row>'
        '<row r="3"><c r="A3"/></row>'
        '<row><c><f>1+1</f><v>2.50</v></c><c t="inlineStr"><is><t>&amp;</t></is></c></row>'
        '<row r="9"><c r="AB9"><v>1E-3</v></c></row>'
    )
    content = make_raw_workbook(
        {"First": rows_xml, "Blank": "", "Last": "<row><c><v>1</v></c></row>"},
        2,
        shared_strings,
    )
    expected = [
        (0, "First", False, 2, [None, " a ", "b c"], None),
        (0, "First", False, 4, ["2.50", "&"], None),
        (0, "First", False, 9, [None] * 27 + ["1E-3"], None),
        (2, "Last", True, 1, ["1"], None),
    ]
    assert_same_rows(decode(spark, content), expected)


def test_reads_all_rows_of_large_sheet(spark):
    rows_df = decode(
        spark, workbook({"Data": [[number] for number in range(40_000)]})
    ).select("row_no", "cells")
    assert_same_rows(rows_df, [(number + 1, [str(number)]) for number in range(40_000)])


def test_decodes_max_width_rows_in_bounded_memory(spark):
    content = make_raw_workbook(
        {
            "Data": "".join(
                f'<row><c r="XFD{row_no}"><v>1</v></c></row>'
                for row_no in range(1, 2001)
            )
        }
    )
    batches = make_arrow_table([("a", 1, content)], FILES_SCHEMA).to_batches()
    tracemalloc.start()
    cell_count = sum(
        len(batch["cells"].values)
        for batch in workbooks._decode_workbooks(iter(batches))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cell_count == 2000 * 16_384
    assert peak_bytes < 20 * 2**20


def test_partially_corrupt_file_returns_only_error_row(spark):
    content = make_raw_workbook(
        {
            "Good": "<row><c><v>1</v></c></row>",
            "Bad": '<row><c t="s"><v>5</v></c></row>',
        }
    )
    assert_same_rows(
        decode(spark, content), [(None, None, None, None, None, "unreadable")]
    )


def test_corrupt_files_do_not_fail_job(spark):
    # Fuzz a synthetic workbook: one copy per byte offset, with that byte set to a random value.
    original = workbook({"Data": [["a", 1]]})
    rng = Random(3)
    corrupted = [
        original[:offset] + bytes([rng.randrange(256)]) + original[offset + 1 :]
        for offset in range(len(original))
    ]
    contents = [
        None,
        *corrupted,
        *(original[:offset] for offset in range(0, len(original), 20)),
    ]
    decoded_df = parse_workbook_cells(
        make_dataframe(
            spark,
            [(str(index), 1, content) for index, content in enumerate(contents)],
            FILES_SCHEMA,
        )
    )
    outcomes = [(row.cells, row.error) for row in decoded_df.collect()]
    assert len(outcomes) == len(contents)
    assert all(
        outcome in [(["a", "1"], None), (None, "unreadable")] for outcome in outcomes
    )


def test_sample_workbooks_match_reference_decoder(spark, sample_dir, decoded_sample):
    assert_same_rows(queries.workbook_cells(spark, sample_dir), decoded_sample)


def test_cleaning_produces_master_tables_rejects_and_summary(spark, landing, tmp_path):
    store = cleaning.clean_workbooks(spark, landing, str(tmp_path / "clean"))

    assert_same_rows(
        store.read(cleaning.MONTHLY_MASTER),
        [
            (7, MAY, 10, 1000.0, 200000.0, None, None, 2000.0, None, "FY2024-25"),
            (7, JUNE, 11, 1100.0, 210000.0, 10.0, 5.0, 1909.09, None, "FY2024-25"),
        ],
    )
    assert_same_rows(
        store.read(cleaning.SYSTEMS_MASTER).dropna(),
        [
            (0, MAY, "May 2024", "UPI", 3.0, 10.0, 75.0, 25.0),
            (0, MAY, "May 2024", "IMPS", 1.0, 30.0, 25.0, 75.0),
        ],
    )
    reject_cases = [
        (store.read(cleaning.UNREADABLE_FILES), "7/c/upi_Monthly.xlsx", "unreadable"),
        (
            store.read_rejected(cleaning.MONTHLY_ROWS),
            "7/a b/upi Monthly+1.xlsx",
            "bad_month",
        ),
        (store.read_rejected(cleaning.INDICATOR_FILES), "PSI2.xlsx", "bad_sheet_month"),
    ]
    for rejected_df, *expected_row in reject_cases:
        assert_same_rows(
            rejected_df.select("file_path", "reject_reason"), [expected_row]
        )
    assert store.notes[cleaning.MONTHLY_MASTER] == {
        "rows": 2,
        "months": 2,
        "first_month": "2024-05-01",
        "last_month": "2024-06-01",
        "rejected": 1,
    }
    assert (
        store.notes[cleaning.SYSTEMS_MASTER]["rows"]
        == len(store.notes[cleaning.SYSTEMS_MASTER]["systems"])
        == 6
    )


def test_listing_and_cleaning_include_empty_and_hidden_files(spark, tmp_path):
    def make_monthly_report(month_name: str) -> bytes:
        return workbook({"Data": [MONTHLY_HEADER, [f"{month_name}-2024", 1, 1, 1]]})

    files = {
        "2024/7/upi_Monthly.xlsx": make_monthly_report("April"),
        "2024/7/_upi_Monthly.xlsx": make_monthly_report("May"),
        "2024/7/_late/.deep/er/upi_Monthly.xlsx": make_monthly_report("June"),
        "2024/8/empty_upi_Monthly.xlsx": b"",
        ".notes": b"ignored",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    listing_df = cleaning.list_landing_files(spark, landing_dir).select(
        "file_path", "size_bytes"
    )
    assert_same_rows(
        listing_df, [(path, len(content)) for path, content in files.items()]
    )

    store = cleaning.clean_workbooks(
        spark, landing_dir, str(tmp_path / "clean"), market_level=2
    )
    assert_same_rows(
        store.read(cleaning.MONTHLY_MASTER_CSV).groupBy("market_id").count(), [(7, 3)]
    )
    assert_same_rows(
        store.read(cleaning.UNREADABLE_FILES),
        [("2024/8/empty_upi_Monthly.xlsx", 8, "unreadable")],
    )


def test_rerun_overwrites_only_master_tables_with_input_data(
    spark, landing, tmp_path, caplog
):
    output_dir = str(tmp_path / "clean")
    monthly_only_files = {
        "upi_Monthly.xlsx": workbook({"Data": [MONTHLY_HEADER, ["May-2024", 1, 5, 1]]})
    }
    rerun_landing_dir = write_files(tmp_path / "later", monthly_only_files)

    cleaning.clean_workbooks(spark, landing, output_dir)
    store = cleaning.clean_workbooks(spark, rerun_landing_dir, output_dir)

    assert_same_rows(store.read(cleaning.MONTHLY_MASTER).select("volume_mn"), [(5.0,)])
    assert store.read(cleaning.SYSTEMS_MASTER).count() == 6
    with caplog.at_level(logging.WARNING):
        assert cleaning.list_landing_files(spark, rerun_landing_dir).count() == 1
    assert "No systems reports" in caplog.text


@pytest.mark.parametrize(
    ("by_label", "system"), [(False, "Credit_Card"), (True, "Debit_Card")]
)
def test_single_debit_row_maps_to_credit_card_unless_cards_by_label(
    spark, by_label, system
):
    cells = make_indicator_row("4.2.1 PoS based $", "26.75", "0.125")
    sheet_rows_df = feed(
        spark, "sheet_rows", [("PSI.xlsx", 1, 0, "May 2024", True, 60, cells)]
    )
    labelled_df = extract_labelled_rows(
        indicator_files(sheet_rows_df, IndicatorLayout(cards_by_label=by_label))
    )
    assert_same_rows(labelled_df, [("PSI.xlsx", 1, 60, system, 2.67, 0.12, True)])


def test_extracts_rows_with_custom_layout(spark):
    sheet_rows_df = feed(
        spark,
        "sheet_rows",
        [("PSI.xlsx", 1, 0, "May 2024", True, 90, ["Instant", "20", "5"])],
    )
    layout = IndicatorLayout(
        {"Instant": "UPI"}, label_cell=0, volume_cell=1, value_cell=2, last_row=99
    )
    assert_same_rows(
        extract_labelled_rows(indicator_files(sheet_rows_df, layout)),
        [("PSI.xlsx", 1, 90, "UPI", 2.0, 5.0, True)],
    )
