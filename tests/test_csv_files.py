"""Tests for importing CSV exports."""

import csv
import io
import tracemalloc
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from paytide.jobs import imports
from paytide.plans.ingest import queries
from paytide.sources.csv_files import (
    LARGE_FILE_BYTES,
    news_records,
    read_records,
    split_files,
    stream_records,
)
from paytide.sources.feeds import read_feed
from tests.support import brute_force
from tests.support.builders import make_dataframe, write_files
from tests.support.compare import assert_same_rows, column


@pytest.mark.parametrize(
    ("dataset", "query", "read_plainly"),
    [
        ("monthly", queries.read_monthly_csv, brute_force.monthly_csv_records),
        ("news", queries.read_news_csv, brute_force.news_csv_records),
    ],
)
def test_sample_files_match_reference_parser(
    spark, sample_dir, dataset, query, read_plainly
):
    files = [
        file
        for file in read_feed(spark, sample_dir, "csv_files").collect()
        if file.dataset == dataset
    ]
    expected = [
        (file.file_path, *record)
        for file in files
        for record in read_plainly(file.content)
    ]
    assert_same_rows(query(spark, sample_dir), expected)


def test_invalid_monthly_records_are_quarantined_without_dropping_valid_ones(
    spark, tmp_path
):
    expected_rejects = {
        "1,2025-03-01,1,1": "field_count",
        '1,2025-03-01,1,1,1,"note\n2,2025-03-01,2,2,2\n"': "field_count",
        "1,2025-02-30,1,1,1": "bad_report_month",
        '1,2025-03-01,1",1,1': "bad_banks_live",
        "1,2025-03-01,2147483648,1,1": "bad_banks_live",
        "1,2025-03-01,1,9999999999.995,1": "bad_volume_mn",
        "NaN,2025-03-01,1,1,1": "missing_key",
    }
    valid_record = '"9000000001",2025-03-04,"",-1.005,NaN'
    text = "\r\n".join(
        ["\ufeffa,b,c,d,e", valid_record, "", *expected_rejects, valid_record]
    )
    exports_dir = write_files(
        tmp_path / "exports",
        {"monthly/a b.csv": text.encode(), "monthly/header.csv": b"a,b\n"},
    )

    store = imports.import_monthly_csv(spark, exports_dir, str(tmp_path / "out"))

    expected_row = (
        "monthly/a b.csv",
        9000000001,
        date(2025, 3, 4),
        None,
        Decimal("-1.01"),
        None,
    )
    assert_same_rows(store.read(imports.MONTHLY_RECORDS), [expected_row] * 2)
    assert_same_rows(
        store.read_rejected(imports.MONTHLY_RECORDS).select("record", "reject_reason"),
        expected_rejects.items(),
    )
    assert store.notes[imports.MONTHLY_RECORDS] == {
        "accepted": 2,
        "rejected": len(expected_rejects),
    }


def test_news_columns_are_matched_per_file(spark, tmp_path):
    files = {
        "news/a.csv": b"desk,scraped_at,headline\nx,2025-03-04T05:06:07.5, a \nx,2025-03-04 05:06:07,b\nx,,\nx,y\n",
        "news/_b.csv": b'"headline",url,fraud_type\nc\\,/c,own label',
    }
    store = imports.import_news_csv(
        spark, write_files(tmp_path / "exports", files), str(tmp_path / "out")
    )

    assert_same_rows(
        store.read(imports.NEWS_RECORDS),
        [
            (
                "news/a.csv",
                " a ",
                None,
                None,
                "not_fraud",
                None,
                datetime(2025, 3, 4, 5, 6, 7, 500000),
            ),
            ("news/a.csv", "b", None, None, "not_fraud", None, None),
            ("news/_b.csv", "c\\", None, "/c", "own label", None, None),
        ],
    )
    reasons = column(
        store.read_rejected(imports.NEWS_RECORDS), "reject_reason", "record_no"
    )
    assert reasons == ["missing_headline", "field_count"]


def test_large_file_is_fully_read_alongside_small_files(spark):
    headlines = [f"{i:0500}" for i in range(LARGE_FILE_BYTES // 500)]
    rows = [
        ("large.csv", "\n".join(["headline", *headlines])),
        ("small.csv", "headline\nsmall"),
        ("null.csv", None),
    ]
    records = news_records(
        split_files(make_dataframe(spark, rows, "file_path string, content string"))
    )
    assert column(records, "headline", "file_path", "record_no") == [
        *headlines,
        "small",
    ]


def test_file_on_disk_is_streamed_with_bounded_memory(spark, tmp_path):
    exports_dir = write_files(
        tmp_path,
        {"news/large.csv": b"headline\n" + (b'"two\n%s"\n' % (b"x" * 500)) * 20_000},
    )
    records = news_records(read_records(spark, exports_dir, "news"))
    assert_same_rows(
        records.groupBy("headline").count(), [("two\n" + "x" * 500, 20_000)]
    )
    tracemalloc.start()
    count = sum(
        1 for _ in stream_records(LocalFileSystem(), f"{exports_dir}/news/large.csv")
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 20_001
    assert peak < LARGE_FILE_BYTES


def test_missing_news_directory_yields_empty_table(spark, tmp_path):
    assert (
        imports.import_news_csv(spark, str(tmp_path), str(tmp_path / "out"))
        .read(imports.NEWS_RECORDS)
        .isEmpty()
    )


_TEXT_STRATEGY = st.text('",\r\n\\ a₹', min_size=1, max_size=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY), min_size=30, max_size=60))
def test_quoted_fields_round_trip(spark, records):
    records = [*records, ('"long", ' * 20_000, "x")]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("headline", "source"), *records])
    files = make_dataframe(
        spark, [("a.csv", buffer.getvalue())], "file_path string, content string"
    )
    assert_same_rows(
        news_records(split_files(files)).select("headline", "source"), records
    )
