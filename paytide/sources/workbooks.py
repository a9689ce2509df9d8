"""Parse xlsx workbooks in bulk into a grid with one array of cell strings per sheet row."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

UNREADABLE = "unreadable"

_GRID_SCHEMA = """
    file_path string, market_id bigint, sheet_index int, sheet_name string, is_active boolean,
    row_no int, cells array<string>, error string"""
# Buffer and batch rows by size (cells and characters), since one cell in a distant column makes a row very wide.
_MAX_BATCH_SIZE = 2**21
_STREAMING_THRESHOLD_BYTES = 2**20
_MAX_COLUMNS = 16_384

# Exceptions raised by a corrupt archive, malformed XML or a dangling reference in either.
_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Sheet index, sheet name, whether the sheet is active, row number, cells, and the row's size.
SheetRow = tuple[int, str, bool, int, list[str | None], int]


def parse_workbook_cells(files: DataFrame) -> DataFrame:
    """Parse the ``content`` of each file into sheet rows, without a shuffle.

    Cells contain the raw values stored in the file, from column A to the row's last non-empty cell.
    Blank rows are skipped. A file that cannot be parsed produces a single row with ``error`` set to
    ``unreadable``, so a corrupt upload does not fail the job.
    """
    return files.select("file_path", "market_id", "content").mapInArrow(
        _decode_workbooks, _GRID_SCHEMA
    )


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        rows, batch_size = [], 0
        for file_index, content in enumerate(files["content"]):
            sheet_rows = _try_read_rows(content.as_py() or b"")
            if sheet_rows is None:
                rows.append((file_index, None, None, None, None, None, UNREADABLE))
            for *row, row_size in sheet_rows or ():
                rows.append((file_index, *row, None))
                batch_size += row_size
                if batch_size >= _MAX_BATCH_SIZE:
                    yield _build_grid_batch(files, rows)
                    rows, batch_size = [], 0
        if rows:
            yield _build_grid_batch(files, rows)


def _try_read_rows(content: bytes) -> Iterable[SheetRow] | None:
    """Return a file's rows, or None if any part is corrupt. A large file is validated first, then re-read lazily."""
    buffered_rows, total_size = [], 0
    try:
        for row in _iter_workbook_rows(content):
            total_size += row[-1]
            if total_size <= _MAX_BATCH_SIZE:
                buffered_rows.append(row)
    except _PARSE_ERRORS:
        return None
    return (
        buffered_rows if total_size <= _MAX_BATCH_SIZE else _iter_workbook_rows(content)
    )


def _build_grid_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    file_index, sheet_index, sheet_name, is_active, row_no, cells, error = zip(*rows)
    take_indices = pa.array(file_index)
    return pa.record_batch(
        {
            "file_path": files["file_path"].take(take_indices),
            "market_id": files["market_id"].take(take_indices),
            "sheet_index": pa.array(sheet_index, pa.int32()),
            "sheet_name": pa.array(sheet_name, pa.string()),
            "is_active": pa.array(is_active, pa.bool_()),
            "row_no": pa.array(row_no, pa.int32()),
            "cells": pa.array(cells, pa.list_(pa.string())),
            "error": pa.array(error, pa.string()),
        }
    )


def _iter_workbook_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield the rows of all sheets in tab order, which may differ from the order of the archive's parts."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if any(
            part.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
            for part in archive.infolist()
        ):
            raise ValueError("a compression method that xlsx does not allow")
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        ns = workbook.tag.removesuffix("workbook")
        parts_by_rel_id, shared_strings = {}, []
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            )[1:]
            parts_by_rel_id[relationship.attrib["Id"]] = part
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _text(item, ns) for item in _iter_elements(archive, part, ns + "si")
                ]

        view = workbook.find(f"{ns}bookViews/{ns}workbookView")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        for sheet_index, sheet in enumerate(workbook.iter(ns + "sheet")):
            [rel_id] = (value for name, value in sheet.items() if name.endswith("}id"))
            row_no = 0
            for row in _iter_elements(archive, parts_by_rel_id[rel_id], ns + "row"):
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no < 2**31:
                    raise ValueError(f"row number {row_no}")
                cells, char_count = _parse_row_cells(row, shared_strings, ns)
                if cells:
                    yield sheet_index, sheet.attrib[
                        "name"
                    ], sheet_index == active_index, row_no, cells, 4 * len(
                        cells
                    ) + char_count


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield a part's elements with the given tag. Large parts are streamed rather than loaded into memory."""
    if archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: Element, shared: list[str], ns: str
) -> tuple[list[str | None], int]:
    """Return a row's cell values, starting at column A, and their total character count."""
    cells: list[str | None] = []
    column, char_count, value_tag = 0, 0, ns + "v"
    for cell in row.findall(ns + "c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column = _parse_column_number(address) if address else column + 1
        if cell_type == "inlineStr":
            inline_string = cell.find(ns + "is")
            value = None if inline_string is None else _text(inline_string, ns)
        else:
            value = cell.findtext(value_tag) or None
            if value and cell_type == "s":
                value = shared[int(value)]
        if value is not None:
            cells += [None] * (column - len(cells))
            cells[column - 1] = value
            char_count += len(value)
    return cells, char_count


def _text(item: Element, ns: str) -> str:
    """Return a string item's plain text or concatenated rich text runs, ignoring phonetic hints."""
    plain_text = item.findtext(ns + "t")
    return plain_text or "".join(
        run.findtext(ns + "t", "") for run in item.findall(ns + "r")
    )


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 1 for ``A7`` and 28 for ``AB7``."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"cell address {address}")
    return number
