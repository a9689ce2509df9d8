"""Tests for PDF table extraction. The files are synthetic, and some are intentionally corrupt."""

import logging
import re
import zlib
from itertools import groupby
from random import Random

from paytide.jobs.report_tables import PROBLEM_FILES, REPORT_TABLES, detect_pdf_tables
from paytide.operators.pdf_tables import extract_ruled_tables
from paytide.plans.pdf_tables import queries
from paytide.session import stage
from paytide.sources.feeds import feed_path
from paytide.sources.pdfs import read_pdf_pages
from tests.support.builders import write_feed, write_files
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.page_tables import extract_aligned_tables, ruled_grids


def pdf(*page_streams: str) -> bytes:
    """Build a PDF with its pages stored in reverse order and every other content stream compressed."""
    kids = " ".join(f"{3 + 2 * i} 0 R" for i in reversed(range(len(page_streams))))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{kids}] >>".encode(),
    ]
    for i, stream in enumerate(reversed(page_streams)):
        data, stream_filter = (
            (zlib.compress(stream.encode()), b"/Filter /FlateDecode")
            if i % 2
            else (stream.encode(), b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< %s /Length %d >>\nstream\n%s\nendstream"
            % (stream_filter, len(data), data)
        )
    content = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, body in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    return (
        content
        + xref
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(content)
    )


def text(*spans: tuple) -> str:
    return (
        " BT /F1 10 Tf "
        + " ".join(f"1 0 0 1 {x} {y} Tm ({words}) Tj" for x, y, words in spans)
        + " ET "
    )


def draw_grid(x: int, y: int, width: int, height: int) -> str:
    """Return PDF operators that draw a 2x2 grid with the given cell size."""
    return "".join(
        f" {x + dx} {y + dy} {width} {height} re S "
        for dx in (0, width)
        for dy in (0, height)
    )


def test_prefers_ruled_tables_and_falls_back_to_aligned_text(spark, tmp_path):
    single_row_grids = "0 700 50 20 re 50 700 50 20 re S 0 650 90 20 re S" + text(
        (5, 655, "boxed note")
    )
    merged_cell_grid = (
        "q 1 0 0 1 100 500 cm 0 30 200 20 re S 0 0 100 30 re S 101 1 99 28 re S"
    )
    merged_cell_grid += r" BT /F1 10 Tf 5 5 Td [(lo) -20 (w) -600 <4131>] TJ 0 12 Td (\(up\)  \226) Tj 120 20 Td (Head) Tj ET Q "
    thin_rect_grid = "".join(
        f"{400 + offset} 510 0.5 40 re f 400 {510 + offset} 40 0.5 re f "
        for offset in (0, 20, 40)
    )
    thin_rect_grid += text((425, 515, "z"))
    aligned_text = text(
        (0, 90, "A caption"),
        (100, 60, "12"),
        (0, 60, "Big Bank"),
        (0, 70, "Bank"),
        (94, 70, "Volume"),
    )
    aligned_text += text(
        (0, 50, "Other"),
        (200, 50, "note"),
        (0, 40, "prose ends it"),
        (0, 30, "lone"),
        (99, 30, "line"),
    )
    files = {
        "ruled.pdf": pdf(
            aligned_text, single_row_grids + merged_cell_grid + thin_rect_grid
        ),
        "_more/aligned.pdf": pdf(single_row_grids + aligned_text, "", aligned_text),
        "wide.pdf": pdf(
            text(
                (0, 20, "one wide heading"), (200, 20, "x"), (0, 10, "a"), (70, 10, "b")
            )
        ),
        "prose.pdf": pdf(text((0, 0, "only prose"))),
        "cut.pdf": pdf(merged_cell_grid)[:-20],
        "empty.pdf": b"",
        "other.PDF": pdf(merged_cell_grid),
    }
    store = detect_pdf_tables(
        spark, write_files(tmp_path / "reports", files), str(tmp_path / "out")
    )

    aligned_rows = [
        ["Bank", "Volume", None],
        ["Big Bank", "12", None],
        ["Other", None, "note"],
    ]
    assert_same_rows(
        store.read(REPORT_TABLES),
        [
            ("ruled.pdf", "primary", 2, 1, [["Head", None], ["(up) –\nlow A1", ""]]),
            ("ruled.pdf", "primary", 2, 2, [["", ""], ["", "z"]]),
            ("_more/aligned.pdf", "fallback", None, 0, aligned_rows),
            ("_more/aligned.pdf", "fallback", None, 1, aligned_rows),
            (
                "wide.pdf",
                "fallback",
                None,
                0,
                [["one wide heading", "x"], ["a b", None]],
            ),
        ],
    )
    expected_problems = [
        ("prose.pdf", "no_tables"),
        ("cut.pdf", "damaged"),
        ("empty.pdf", "damaged"),
    ]
    assert_same_rows(store.read(PROBLEM_FILES), expected_problems)


def test_handles_duplicate_file_names_nested_grids_and_malformed_pages(spark, tmp_path):
    simple_grid = draw_grid(0, 0, 100, 50) + text((5, 60, "a b"), (105, 10, "c"))
    overflow_coord = "9" * 400
    aligned_text = text((0, 20, "k"), (99, 20, "v"), (0, 10, "1"), (99, 10, "2"))
    files = [
        *[
            ("twice.pdf", pdf(simple_grid)),
            ("aligned twice.pdf", pdf(aligned_text)),
            ("null.pdf", None),
        ]
        * 2,
        ("halves.pdf", pdf(draw_grid(0, 0, 100, 50))),
        ("halves.pdf", pdf(text((5, 60, "overlaid")))),
        (
            "nested.pdf",
            pdf(simple_grid + draw_grid(20, 10, 30, 15) + text((25, 28, "in"))),
        ),
        (
            "senseless.pdf",
            pdf(
                "9 9 l S",
                "",
                simple_grid + text((overflow_coord, 10, "x"), (5, overflow_coord, "y")),
                aligned_text,
            ),
        ),
        (None, pdf(simple_grid)),
    ]
    store = detect_pdf_tables(
        spark,
        write_feed(tmp_path / "files.parquet", "pdf_files", files),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        store.read(REPORT_TABLES),
        [
            ("twice.pdf", "primary", 1, 0, [["a a b b", ""], ["", "c c"]]),
            (
                "aligned twice.pdf",
                "fallback",
                None,
                0,
                [["k k", "v v"], ["1 1", "2 2"]],
            ),
            ("halves.pdf", "primary", 1, 0, [["overlaid", ""], ["", ""]]),
            ("nested.pdf", "primary", 1, 0, [["a b", ""], ["in", "c"]]),
            ("nested.pdf", "primary", 1, 1, [["in", ""], ["", ""]]),
            ("senseless.pdf", "primary", 3, 0, [["a b", ""], ["", "c"]]),
        ],
    )
    assert_same_rows(
        store.read(PROBLEM_FILES),
        [("null.pdf", "damaged"), ("senseless.pdf", "damaged")],
    )


def test_ruled_table_extraction_avoids_shuffle_and_drops_words_from_table_pages(
    spark, tmp_path
):
    files = {
        "a.pdf": pdf(
            draw_grid(0, 0, 100, 50) + text((5, 60, "cell")), text((0, 0, "prose"))
        )
    }
    pages_df = stage(read_pdf_pages(spark, write_files(tmp_path / "reports", files)))
    assert not re.search(
        "Exchange|Join", get_physical_plan(extract_ruled_tables(pages_df))
    )
    extracted_df = extract_ruled_tables(pages_df, with_other_pages=True)
    assert_same_rows(
        extracted_df.select("page_number", "table_index", "words.text"),
        [(1, 0, None), (2, None, ["prose"])],
    )


def test_decoding_tolerates_single_byte_corruption(spark, tmp_path):
    valid_pdf = pdf("0 0 9 9 re S", "0 0 m 9 0 l h S" + text((1, 1, r"a\(b")))
    rng = Random(1)
    files = [
        (f"{i}.pdf", valid_pdf[:i] + rng.randbytes(1) + valid_pdf[i + 1 :])
        for i in range(len(valid_pdf))
    ]
    pages_df = read_pdf_pages(
        spark,
        write_feed(
            tmp_path / "files.parquet", "pdf_files", [*files, ("null.pdf", None)]
        ),
    )
    assert len({page.source_file for page in pages_df.collect()}) == len(files) + 1


def test_warns_when_directory_has_no_pdf_files(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        store = detect_pdf_tables(
            spark,
            write_files(tmp_path / "reports", {"a.txt": b""}),
            str(tmp_path / "out"),
        )
    assert "No PDF files" in caplog.text
    assert store.read(REPORT_TABLES).isEmpty()


def test_sample_tables_match_reference_implementation(spark, sample_dir):
    pages = (
        read_pdf_pages(spark, feed_path(sample_dir, "pdf_files"))
        .orderBy("source_file", "page_number")
        .collect()
    )
    expected = []
    for name, file_pages in (
        (name, list(group))
        for name, group in groupby(pages, lambda page: page.source_file)
    ):
        grids = [
            ("primary", page.page_number, *indexed_grid)
            for page in file_pages
            for indexed_grid in enumerate(ruled_grids(page))
        ]
        aligned_tables = (
            table for page in file_pages for table in extract_aligned_tables(page)
        )
        fallback_tables = [
            ("fallback", None, *indexed_table)
            for indexed_table in enumerate(aligned_tables)
        ]
        for *table_key, rows in [
            grid for grid in grids if len(grid[-1]) > 1
        ] or fallback_tables:
            expected += [
                (name, *table_key, *indexed_row) for indexed_row in enumerate(rows)
            ]
    assert {row[1] for row in expected} == {"primary", "fallback"}
    assert_same_rows(queries.detect_pdf_tables(spark, sample_dir), expected)
