"""Round-trip tests for WARC archives, including decoding them without this library."""

import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from paytide.llm import definitions, queries
from paytide.llm.warc import (
    DICTIONARY_MAGIC,
    ArchiveOptions,
    read_archives,
    restore_pages,
    write_archives,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_sql, prose, table
from tests.support.compare import assert_same_rows

PAGE_COLUMNS = "page_id url html"
# Synthetic URLs, including a header injection attempt.
URLS = [
    None,
    "",
    "about:blank",
    "http://a.example/é x%20?q=%zz",
    "http://a.example/\r\nWARC-Type: revisit",
]


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", prose(0, 700_000)]
    rows = [(2**40 + n, URLS[n % len(URLS)], html) for n, html in enumerate(payloads)]
    rows += [
        (page_id, "http://a.example/", "é" * 50) for page_id in (3, -2, -2, 9, 9, None)
    ]
    rows += [(page_id, "http://a.example/", "x" * 99) for page_id in (20, 21)]
    manifest = write_archives(
        table(spark, rows, PAGE_COLUMNS), str(tmp_path), ArchiveOptions(file_bytes=1)
    ).collect()
    records = read_archives(spark, str(tmp_path))

    assert len(manifest) == len(rows)
    assert_same_rows(
        restore_pages(records),
        [(page_id, url, html or "") for page_id, url, html in rows],
    )
    revisits = records.filter("record_type = 'revisit'")
    digest = hashlib.sha256(("é" * 50).encode()).hexdigest()
    assert_same_rows(
        revisits.select(
            "page_id", "refers_to", "declared_bytes", "declared_digest", "payload"
        ),
        [(page_id, -2, 100, digest, None) for page_id in (3, 9, 9)],
    )


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    rows = [
        (n, f"http://a.example/{n}", f"<nav>{prose(0, 150)}</nav><p>{prose(n, 20)}</p>")
        for n in range(1, 200)
    ]
    [entry] = write_archives(
        table(spark, rows, PAGE_COLUMNS).coalesce(1), str(tmp_path)
    ).collect()
    archive = (tmp_path / entry.file).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == DICTIONARY_MAGIC
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))
    )

    offsets = dict(
        read_archives(spark, str(tmp_path)).select("page_id", "offset").collect()
    )
    records = [
        decompressor.decompressobj().decompress(archive[offsets[page_id] :])
        for page_id, _, _ in rows
    ]
    for record, (_, url, html) in zip(records, rows):
        header, _, block = (
            record.decode().removesuffix("\r\n\r\n").partition("\r\n\r\n")
        )
        assert {
            "WARC/1.1",
            f"WARC-Target-URI: {url}",
            f"Content-Length: {len(block)}",
        } < set(header.split("\r\n"))
        assert block.endswith(f"\r\n\r\n{html}")
    assert len(archive) < 0.6 * sum(
        len(zstandard.compress(record)) for record in records
    )

    (tmp_path / entry.file).write_bytes(archive[:-3])
    with pytest.raises(PythonException, match="198 of 199 records"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_single_null_page(spark, tmp_path, rows):
    write_archives(table(spark, rows, PAGE_COLUMNS), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == len(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sample_dir,
        definitions.ARCHIVED_PAGES_SQL,
    )
